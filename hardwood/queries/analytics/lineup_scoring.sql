SELECT teamid, array_to_string(five, ',') AS lineup, count(DISTINCT game_id) AS games,
       sum(if(acting_team = teamid, points, 0))::BIGINT AS points_for,
       sum(if(acting_team <> teamid, points, 0))::BIGINT AS points_against
FROM {{fives_on_court}} WHERE points > 0 AND acting_team IS NOT NULL GROUP BY teamid, five
