-- The scoring plays of two-team games, each with the first team's margin after it.
SELECT game_id, actionnumber, play_no, period, clock,
       sum(if(teamid = team_a, points, -points))
           OVER (PARTITION BY game_id ORDER BY play_no)::BIGINT AS margin
FROM {{plays}} JOIN {{two_team_games}} USING (game_id)
WHERE points > 0 AND teamid IS NOT NULL
