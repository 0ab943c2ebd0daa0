WITH once AS {{plays}},
shown AS (
    SELECT game_id, play_no, TRY_CAST(scorehome AS INT) - TRY_CAST(scoreaway AS INT) AS margin
    FROM once
    WHERE regexp_full_match(scorehome, '[0-9]{1,3}') AND regexp_full_match(scoreaway, '[0-9]{1,3}')
),
timed AS (
    SELECT once.*, coalesce(margin, 0) AS margin,
           regexp_extract(clock, '^PT(\d+)M(\d+\.?\d*)S$', ['m', 's']) AS parts
    FROM once ASOF LEFT JOIN shown ON shown.game_id = once.game_id AND shown.play_no < once.play_no
)
SELECT season, personid, count(DISTINCT game_id) AS games, sum(points)::BIGINT AS pts,
       count(*) FILTER (actiontype ILIKE '%pt%') AS fga,
       count(*) FILTER (actiontype ILIKE '%pt%' AND shotresult ILIKE 'made') AS fgm
FROM timed
WHERE personid <> 0 AND period >= 4 AND abs(margin) <= 5
  AND 60 * TRY_CAST(parts.m AS DOUBLE) + TRY_CAST(parts.s AS DOUBLE) <= 300
GROUP BY ALL
