-- The newest usable game document of each game, among those that meet a condition.
SELECT * FROM game_documents
WHERE {{listed_actions raw_content}} > 0 AND $1
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) = 1
