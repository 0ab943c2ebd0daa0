-- For each play of a two-team game, each team that has exactly five players on court.
SELECT p.game_id, actionnumber, p.teamid AS acting_team, points, s.teamid,
       list(s.personid ORDER BY s.personid) AS five
FROM {{plays}} p
JOIN {{stint_spans}} s ON p.game_id = s.game_id AND play_no >= since AND play_no < until
WHERE p.game_id IN (SELECT game_id FROM {{two_team_games}})
GROUP BY ALL HAVING count(*) = 5
