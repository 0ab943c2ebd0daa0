SELECT game_id, actionnumber, seq AS last_seq, count(*) OVER same_action AS deliveries,
       action_timestamp, period, clock, actiontype, shotresult, teamid, personid, assistpersonid
FROM {{live_plays}}
WINDOW same_action AS (PARTITION BY game_id, actionnumber)
QUALIFY seq = max(seq) OVER same_action
