SELECT s.game_id, s.teamid, s.personid,
       sum(if(p.teamid = s.teamid, points, 0))::BIGINT AS points_for,
       sum(if(p.teamid <> s.teamid, points, 0))::BIGINT AS points_against,
       points_for - points_against AS plus_minus
FROM {{stint_spans}} s
LEFT JOIN {{plays}} p ON p.game_id = s.game_id AND play_no >= since AND play_no < until
GROUP BY s.game_id, s.teamid, s.personid
