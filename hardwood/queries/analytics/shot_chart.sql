WITH cells AS (
    SELECT season, teamid,
           least(floor(if(x > 50, 100 - x, x) / 5), 9)::INT AS cell_x,
           least(floor(if(x > 50, 100 - y, y) / 5), 19)::INT AS cell_y,
           count(*) AS attempts, count(*) FILTER (shotresult ILIKE 'made') AS makes
    FROM {{plays}}
    WHERE actiontype ILIKE '%pt%' AND isfinite(x + y)
      AND x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT *, makes / attempts AS pct, sum(makes) OVER cell / sum(attempts) OVER cell AS season_pct
FROM cells WINDOW cell AS (PARTITION BY season, cell_x, cell_y)
