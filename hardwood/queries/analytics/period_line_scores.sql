SELECT game_id, teamid,
       sum(if(period = 1, points, 0))::BIGINT AS q1,
       sum(if(period = 2, points, 0))::BIGINT AS q2,
       sum(if(period = 3, points, 0))::BIGINT AS q3,
       sum(if(period = 4, points, 0))::BIGINT AS q4,
       sum(if(period > 4, points, 0))::BIGINT AS overtime,
       sum(points)::BIGINT AS total
FROM {{plays}} WHERE teamid IS NOT NULL GROUP BY ALL
