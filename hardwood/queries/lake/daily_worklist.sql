SELECT DISTINCT game_id, '2025-26' AS season
FROM {{listed_games ingested_at < '2026-03-11 00:00:00Z'}}
WHERE game_id IS NOT NULL AND game_status = 3 AND game_date BETWEEN '2026-03-07' AND '2026-03-09'
