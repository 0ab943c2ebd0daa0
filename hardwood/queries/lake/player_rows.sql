-- The distinct, unvalidated players of the documents that meet a condition, for a run date.
WITH newest AS {{newest_result_sets player_documents; $1}}
SELECT DISTINCT * EXCLUDE (ingested_at), DATE '$2' AS ingested_date FROM {{typed_players newest}}
