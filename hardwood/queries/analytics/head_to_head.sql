SELECT team_id, opponent_id, count(*) AS games, count(*) FILTER (pts > pts_allowed) AS wins,
       avg(pts - pts_allowed) AS average_margin, max(game_date) AS last_met,
       last(pts - pts_allowed ORDER BY game_date, game_id) AS last_margin
FROM {{team_games}} GROUP BY ALL
