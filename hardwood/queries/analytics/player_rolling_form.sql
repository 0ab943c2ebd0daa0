WITH games AS (
    SELECT player_id, game_id, game_date, pts,
           row_number() OVER career AS game_no,
           avg(pts) OVER (career ROWS 4 PRECEDING) AS last5_pts,
           sum(pts) OVER career::BIGINT AS career_pts,
           (game_date - lag(game_date) OVER career)::INT AS days_since,
           count(*) FILTER (pts < 10) OVER career AS quiet_games
    FROM {{credited_box_scores}} WHERE game_date IS NOT NULL
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
SELECT * EXCLUDE (quiet_games),
       count(*) FILTER (pts >= 10) OVER (PARTITION BY player_id, quiet_games ORDER BY game_no)
           AS streak
FROM games
