SELECT * EXCLUDE (run_no) FROM (
    SELECT *, 1 AS run_no
    FROM {{team_rows season = '2024-25' AND ingested_at < '2025-08-16 00:00:00Z'}}
    UNION ALL
    SELECT *, 2 FROM {{team_rows season = '2025-26' AND ingested_at < '2026-01-16 00:00:00Z'}}
    UNION ALL
    SELECT *, 3 FROM {{team_rows season = '2025-26' AND ingested_at < '2026-03-11 00:00:00Z'}}
)
WHERE teamid IS NOT NULL
QUALIFY run_no = max(run_no) OVER (PARTITION BY season)
