WITH gold AS {{player_box_scores}}
SELECT game_id, player_id, player_name, team, def_actions, COLUMNS('^r_'), fg_text, caption,
       headshot_url
FROM {{comparison_cards gold}}
