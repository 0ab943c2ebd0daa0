SELECT game_id,
       row_number() OVER (PARTITION BY game_id ORDER BY narration_id DESC)::INT AS position,
       narration_id, strftime(narrated_at AT TIME ZONE 'UTC', '%H:%M:%S') AS shown_time,
       game_clock, score_line, coalesce(reply, '(no commentary)') AS narration
FROM narrations QUALIFY position <= 12
