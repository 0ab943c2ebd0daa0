WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER arrivals) AS silence
    FROM {{live_plays}} WINDOW arrivals AS (PARTITION BY game_id ORDER BY arrived_at)
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 600000000) OVER arrivals AS session_no
    FROM gaps WINDOW arrivals AS (PARTITION BY game_id ORDER BY arrived_at)
)
SELECT game_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(*) AS messages, count(DISTINCT actionnumber) AS actions
FROM numbered GROUP BY game_id, session_no
