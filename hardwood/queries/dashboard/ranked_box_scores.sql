-- This season's box scores that meet a condition, numbered in leaderboard order.
SELECT row_number() OVER (
           ORDER BY pts DESC, game_id, player_id, player_name NULLS LAST, team NULLS LAST
       ) AS position, *
FROM {{player_box_scores}} WHERE season = '2025-26' AND $1
