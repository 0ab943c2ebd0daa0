WITH incoming AS MATERIALIZED {{loaded_box_scores}}
SELECT * FROM {{player_box_scores}} ANTI JOIN incoming USING (game_id)
UNION ALL BY NAME
SELECT * FROM incoming
