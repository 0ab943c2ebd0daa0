SELECT game_id, g.player_id, game_date, g.pts,
       ingested_at AS profile_at, player_name, team_id, country, age
FROM {{credited_box_scores}} g
LEFT JOIN {{player_profiles}} p
  ON p.player_id = g.player_id AND {{utc_date ingested_at}} < game_date
QUALIFY row_number() OVER (
    PARTITION BY game_id, g.player_id
    ORDER BY ingested_at DESC, team_id NULLS LAST, player_name NULLS LAST, country NULLS LAST,
             age NULLS LAST) = 1
