SELECT entity, league_id, season, {{utc_date ingested_at}} AS ingested_date, ingested_at,
       strlen(raw_content) AS content_bytes, sha256(raw_content) AS content_sha256
FROM (
    SELECT *, 'players' AS entity FROM player_documents
    UNION ALL
    SELECT *, 'teams' FROM team_documents
)
QUALIFY row_number() OVER (
    PARTITION BY entity, league_id, season, ingested_date ORDER BY ingested_at DESC) = 1
