SELECT game_id, game_date, listed.season,
       count(DISTINCT ingested_at) AS downloads,
       CASE WHEN count(ingested_at) = 0 THEN 'not_fetched'
            WHEN max({{listed_actions raw_content}}) > 0 THEN 'ready'
            ELSE 'unusable' END AS status
FROM {{game_catalog}} listed LEFT JOIN game_documents USING (game_id)
WHERE game_id NOT IN (SELECT {{stripped game_id}} FROM game_actions)
GROUP BY game_id, game_date, listed.season
