WITH listed AS (
    SELECT game_id, season, ingested_at,
           unnest({{as_json raw_content}} -> '$.game.actions[*]') AS action
    FROM (SELECT DISTINCT * FROM game_documents)
)
SELECT season, key AS field,
       count(*) AS actions,
       count(*) FILTER (type = 'NULL') AS null_values,
       count(*) FILTER (type = 'VARCHAR') AS text_values,
       count(DISTINCT (game_id, ingested_at)) AS documents,
       min(ingested_at) AS first_seen,
       lower(key) IN (SELECT column_name FROM (DESCRIBE game_actions)) AS declared
FROM listed, json_each(action) WHERE json_type(action) = 'OBJECT'
GROUP BY season, key
