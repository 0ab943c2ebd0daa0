SELECT game_id, teamid,
       to_timestamp((epoch_us(action_timestamp) // 120000000 - steps_back) * 120) AS window_start,
       count(*) AS scores, sum({{points}})::BIGINT AS points
FROM {{first_deliveries}}, range(5) windows(steps_back)
WHERE {{points}} > 0 AND teamid IS NOT NULL AND action_timestamp IS NOT NULL
GROUP BY ALL
