WITH scored AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_no)
              - row_number() OVER (PARTITION BY game_id, teamid ORDER BY play_no) AS island
    FROM {{plays}} WHERE points > 0 AND teamid IS NOT NULL
)
SELECT game_id, arg_min(actionnumber, play_no) AS first_action,
       arg_max(actionnumber, play_no) AS last_action, teamid, arg_min(period, play_no) AS period,
       count(*) AS scores, sum(points)::BIGINT AS points
FROM scored GROUP BY game_id, teamid, island HAVING sum(points) >= 8
