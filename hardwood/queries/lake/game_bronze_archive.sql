SELECT game_id, year(landed)::INT AS year, month(landed)::INT AS month, day(landed)::INT AS day,
       season, ingested_at,
       strlen(raw_content) AS content_bytes, sha256(raw_content) AS content_sha256
FROM (SELECT *, {{utc_date ingested_at}} AS landed FROM game_documents)
QUALIFY row_number() OVER (PARTITION BY game_id, landed ORDER BY ingested_at DESC) = 1
