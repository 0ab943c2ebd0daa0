SELECT (SELECT max(game_date) FROM {{dashboard_leaderboard}}) AS latest_date,
       (SELECT count(*) FROM {{player_search}}) AS records
