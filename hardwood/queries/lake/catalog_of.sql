-- One row per game in the game logs that meet a condition.
SELECT game_id, game_date, season FROM {{game_log_rows $1}}
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date NULLS LAST, season) = 1
