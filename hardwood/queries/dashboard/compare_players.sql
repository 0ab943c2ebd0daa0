WITH ranked AS {{ranked_box_scores true}}
SELECT list_position([7, 2, 12, 1], position) AS pick, {{stripped game_id}} AS game_id,
       player_id::VARCHAR AS player_id, player_name, caption, pts, reb, ast, COLUMNS('^r_'), fg_text
FROM {{comparison_cards ranked}} WHERE pick IS NOT NULL
