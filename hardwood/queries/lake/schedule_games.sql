SELECT * FROM {{listed_games true}}
