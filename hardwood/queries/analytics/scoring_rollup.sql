SELECT (3 - bit_count(grouping(season, teamid, personid)))::INT AS level, season, teamid, personid,
       count(*) AS actions, count(DISTINCT game_id) AS games,
       coalesce(sum(points), 0)::BIGINT AS points
FROM {{plays}} GROUP BY ROLLUP (season, teamid, personid)
