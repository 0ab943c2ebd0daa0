-- The rows of every usable player document.
WITH usable AS (SELECT DISTINCT * FROM player_documents WHERE {{has_result_set raw_content}})
SELECT * FROM {{typed_players usable}}
