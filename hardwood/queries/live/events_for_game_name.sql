SELECT seq, game_name, game_id, score_display, period, clock, description
FROM {{enriched_events}}
WHERE game_id IN (SELECT arg_min(game_id, first_seq) FROM {{live_game_registry}} GROUP BY game_name)
