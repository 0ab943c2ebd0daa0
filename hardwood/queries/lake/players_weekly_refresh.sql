SELECT * FROM (
    FROM {{player_rows season = '2024-25' AND ingested_at < '2025-08-16 00:00:00Z'; 2025-08-15}}
    UNION ALL
    FROM {{player_rows season = '2025-26' AND ingested_at < '2026-01-16 00:00:00Z'; 2026-01-15}}
    UNION ALL
    FROM {{player_rows season = '2025-26' AND ingested_at < '2026-03-11 00:00:00Z'; 2026-03-10}}
)
WHERE player_id IS NOT NULL
QUALIFY ingested_date = max(ingested_date) OVER (PARTITION BY season)
