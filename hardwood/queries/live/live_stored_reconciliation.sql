WITH live AS MATERIALIZED (
    SELECT game_id, actionnumber, (personid, teamid, lower(actiontype), lower(shotresult)) AS sent
    FROM {{live_current_actions}}
),
loaded AS (
    SELECT game_id, actionnumber, (personid, teamid, lower(actiontype), lower(shotresult)) AS kept
    FROM {{plays}}
)
SELECT game_id,
       count(*) FILTER (sent IS NOT DISTINCT FROM kept) AS agreeing,
       count(sent) FILTER (kept IS NOT NULL AND sent IS DISTINCT FROM kept) AS differing,
       count(*) FILTER (kept IS NULL) AS live_only,
       count(*) FILTER (sent IS NULL) AS stored_only
FROM live FULL JOIN loaded USING (game_id, actionnumber)
GROUP BY game_id HAVING count(sent) > 0 AND count(kept) > 0
