SELECT * FROM {{player_rows season IN ('2023-24', '2024-25'); 2026-03-10}}
WHERE player_id IS NOT NULL
