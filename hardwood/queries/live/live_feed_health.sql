SELECT game_id, sum(deliveries)::BIGINT AS messages, count(*) AS actions,
       max(actionnumber) - min(actionnumber) + 1 - count(*) AS missing,
       count(*) FILTER (furthest > actionnumber) AS out_of_order,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(action_timestamp) > 60000000) AS late
FROM (
    SELECT *, max(actionnumber) OVER (PARTITION BY game_id ORDER BY seq) AS furthest
    FROM {{first_deliveries}}
)
GROUP BY game_id
