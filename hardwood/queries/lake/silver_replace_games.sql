WITH incoming AS MATERIALIZED {{pbp_silver}},
merged AS (
    SELECT game_id, actionnumber, shotresult, timeactual
    FROM game_actions ANTI JOIN incoming USING (game_id)
    UNION ALL
    SELECT game_id, actionnumber, shotresult, timeactual FROM incoming
)
SELECT game_id, year(played)::INT AS year, month(played)::TINYINT AS month,
       day(played)::TINYINT AS day,
       count(*) AS actions,
       count(DISTINCT actionnumber) AS distinct_actions,
       count(*) FILTER (shotresult ILIKE 'made') AS made_shots,
       max(actionnumber) AS last_actionnumber
FROM (SELECT *, {{new_york_date timeactual}} AS played FROM merged)
GROUP BY ALL
