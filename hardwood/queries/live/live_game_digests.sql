SELECT game_id, to_timestamp(epoch_us(arrived_at) // 5000000 * 5) AS window_start,
       count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq,
       string_agg(ai_input, e'\n---\n' ORDER BY seq) AS digest
FROM {{enriched_events}} WHERE game_id IS NOT NULL GROUP BY ALL
