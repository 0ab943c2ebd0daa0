WITH held AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_no)
              - row_number() OVER (PARTITION BY game_id, period, possession ORDER BY play_no)
              AS island
    FROM {{plays}} WHERE possession <> 0
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY min(play_no)) AS possession_no,
       period, possession AS teamid,
       arg_min(actionnumber, play_no) AS first_action,
       arg_max(actionnumber, play_no) AS last_action,
       count(*) AS actions, sum(if(held.teamid = possession, points, 0))::BIGINT AS points
FROM held GROUP BY game_id, period, possession, island
