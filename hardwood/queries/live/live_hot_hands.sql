WITH attempts AS (
    SELECT *, coalesce(shotresult ILIKE 'made', false) AS made,
           count(*) FILTER (NOT made) OVER (PARTITION BY game_id, personid ORDER BY seq) AS misses
    FROM {{first_deliveries}} WHERE actiontype ILIKE '%pt%' AND personid <> 0
)
SELECT seq, game_id, personid, actionnumber,
       row_number() OVER (PARTITION BY game_id, personid, misses ORDER BY seq) AS streak
FROM attempts WHERE made QUALIFY streak >= 3
