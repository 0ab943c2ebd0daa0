SELECT game_id, game_name, seq AS first_seq, arrived_at AS first_seen
FROM {{enriched_events}} WHERE game_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY game_id)
