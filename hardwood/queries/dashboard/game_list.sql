WITH games AS (
    SELECT {{stripped game_id}} AS shown_id, team, opponent, game_date
    FROM {{player_box_scores}} WHERE season = '2025-26' AND team <> ''
    QUALIFY row_number() OVER (
        PARTITION BY shown_id ORDER BY team, opponent, game_date NULLS LAST) = 1
)
SELECT shown_id AS game_id,
       row_number() OVER (ORDER BY game_date DESC NULLS LAST, team DESC, shown_id) AS position,
       game_date,
       least(team, opponent) || ' vs ' || greatest(team, opponent)
           || strftime(game_date, ' (%d/%m)') AS label
FROM games
