WITH delivered AS MATERIALIZED {{live_plays}}
SELECT r.seq, r.game_id, r.personid AS rebounder_id,
       s.seq AS shot_seq, s.personid AS shooter_id, s.teamid = r.teamid AS same_team
FROM delivered r
LEFT JOIN delivered s
  ON s.game_id = r.game_id AND s.actionnumber = r.shotactionnumber AND s.seq <> r.seq
 AND abs(epoch_us(s.arrived_at) - epoch_us(r.arrived_at)) <= 60000000
WHERE r.actiontype ILIKE 'rebound'
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY s.seq DESC) = 1
