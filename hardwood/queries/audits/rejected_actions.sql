WITH newest AS {{newest_game_documents true}}
SELECT game_id, loaded_at, action_pos,
       CASE WHEN period IS NOT NULL THEN 'missing actionnumber'
            WHEN actionnumber IS NOT NULL THEN 'missing period'
            ELSE 'missing actionnumber, period' END AS reason
FROM {{typed_actions newest}} WHERE actionnumber IS NULL OR period IS NULL
