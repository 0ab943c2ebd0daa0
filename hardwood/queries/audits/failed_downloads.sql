WITH snapshots AS (
    SELECT 'game_log_documents' AS source, * FROM game_log_documents
    UNION ALL SELECT 'player_documents', * FROM player_documents
    UNION ALL SELECT 'team_documents', * FROM team_documents
),
downloads AS MATERIALIZED (
    SELECT 'game_documents' AS source, game_id AS subject, ingested_at, raw_content,
           {{listed_actions raw_content}} > 0 AS usable
    FROM game_documents
    UNION
    SELECT source, league_id || '/' || season, ingested_at, raw_content,
           {{has_result_set raw_content}}
    FROM snapshots
)
SELECT source, subject, ingested_at,
       CASE WHEN coalesce(raw_content, '') = '' THEN 'blank'
            WHEN NOT json_valid(raw_content) THEN 'malformed'
            ELSE 'no_records' END AS reason,
       (SELECT min(later.ingested_at) FROM downloads later
        WHERE later.usable AND later.source = failed.source AND later.subject = failed.subject
          AND later.ingested_at > failed.ingested_at) AS recovered_at
FROM downloads failed WHERE NOT usable
