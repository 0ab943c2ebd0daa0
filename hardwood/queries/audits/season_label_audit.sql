WITH games AS (
    SELECT game_id, season, {{new_york_date timeactual}} AS game_date,
           year(game_date - INTERVAL 6 MONTH) AS july, year(game_date - INTERVAL 9 MONTH) AS october
    FROM {{plays}} WHERE play_no = 1
)
SELECT game_id, season, game_date,
       printf('%d-%02d', july, (july + 1) % 100) AS july_season,
       printf('%d-%02d', october, (october + 1) % 100) AS october_season,
       CASE WHEN game_date IS NOT NULL THEN season IS DISTINCT FROM july_season END AS mislabelled
FROM games
