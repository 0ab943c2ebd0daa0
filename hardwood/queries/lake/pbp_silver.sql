WITH newest AS {{newest_game_documents true}}
SELECT * EXCLUDE (loaded_at) FROM {{typed_actions newest}}
WHERE actionnumber IS NOT NULL AND period IS NOT NULL
