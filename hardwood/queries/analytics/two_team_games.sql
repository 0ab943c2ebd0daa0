SELECT game_id, min(teamid) AS team_a, max(teamid) AS team_b FROM game_actions
GROUP BY game_id HAVING count(DISTINCT teamid) = 2
