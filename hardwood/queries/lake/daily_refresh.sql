WITH yesterday AS {{daily_load 2026-03-09}}, today AS MATERIALIZED {{daily_load 2026-03-10}}
SELECT * FROM yesterday ANTI JOIN today USING (game_id)
UNION ALL BY NAME
SELECT * FROM today
