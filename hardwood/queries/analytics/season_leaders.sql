WITH qualified AS (FROM {{player_season_totals}} WHERE season IS NOT NULL AND games >= 2)
SELECT season, category, player_id,
       rank() OVER (PARTITION BY season, category ORDER BY total / games DESC) AS place,
       games, total, total / games AS per_game
FROM (UNPIVOT qualified ON pts, reb, ast, stl, blk INTO NAME category VALUE total)
QUALIFY place <= 10 AND total > 0
