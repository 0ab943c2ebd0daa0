WITH latest AS (
    SELECT *, {{stripped game_id}} AS shown_id FROM {{player_box_scores}} WHERE season IS NOT NULL
    QUALIFY game_date = max(game_date) OVER (PARTITION BY season)
)
SELECT shown_id AS game_id,
       row_number() OVER (
           PARTITION BY shown_id
           ORDER BY pts DESC, latest.game_id, player_id, player_name NULLS LAST, team NULLS LAST
       ) AS position,
       season, player_name, team, pts, reb, ast, pct_fg, game_date
FROM latest
