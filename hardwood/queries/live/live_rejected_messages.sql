SELECT seq, message_key, payload, live_messages.arrived_at,
       CASE WHEN action IS NULL THEN 'no_json_object'
            WHEN game_id IS NULL THEN 'no_game_id'
            ELSE 'no_action_number' END AS reason
FROM live_messages LEFT JOIN {{live_objects}} USING (seq)
WHERE seq NOT IN (SELECT seq FROM {{live_plays}})
