SELECT *, count(*) OVER same_action AS deliveries FROM {{live_plays}}
WINDOW same_action AS (PARTITION BY game_id, actionnumber)
QUALIFY seq = min(seq) OVER same_action
