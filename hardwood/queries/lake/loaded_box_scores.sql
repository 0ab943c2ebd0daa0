-- The gold rows of each game's newest usable document, with that document's time.
WITH silver AS MATERIALIZED {{pbp_silver}}
SELECT scores.*, ingested_at AS loaded_at
FROM {{box_scores_of silver; action_pos}} scores
JOIN {{newest_game_documents true}} USING (game_id)
