SELECT position, {{stripped game_id}} AS game_id, player_id::VARCHAR AS player_id, player_name,
       team, opponent, pts, reb, ast, pct_fg, game_date
FROM {{ranked_box_scores true}}
