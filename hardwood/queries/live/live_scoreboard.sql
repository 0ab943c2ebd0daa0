SELECT game_id, seq AS last_seq, score_display,
       'Q' || coalesce(period::VARCHAR, 'None') || ' - ' || coalesce(clock, 'None') AS game_clock,
       count(*) OVER (PARTITION BY game_id) AS events
FROM {{enriched_events}} WHERE game_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY game_id)
