-- Each result twice: once from the side of each team.
SELECT game_id, league_id, season, game_date, unnest([true, false]) AS at_home,
       unnest([home_team_id, away_team_id]) AS team_id,
       unnest([away_team_id, home_team_id]) AS opponent_id,
       unnest([home_pts, away_pts]) AS pts,
       unnest([away_pts, home_pts]) AS pts_allowed
FROM {{game_results}}
