-- The newest usable document of each league season in a table, among those that meet a condition.
SELECT * FROM $1
WHERE {{has_result_set raw_content}} AND $2
QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY ingested_at DESC) = 1
