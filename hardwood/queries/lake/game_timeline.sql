WITH timed AS (
    SELECT game_id, actionnumber, period, clock,
           regexp_extract(clock, 'PT(\d+)M(\d+\.?\d*)S', ['m', 's']) AS parts,
           coalesce(60 * TRY_CAST(parts['m'] AS DOUBLE) + TRY_CAST(parts['s'] AS DOUBLE), 0)
               AS seconds_left
    FROM game_actions
)
SELECT game_id,
       row_number() OVER (
           PARTITION BY game_id
           ORDER BY period, if(clock IS NULL, 720, seconds_left) DESC, actionnumber) AS position,
       actionnumber, period, seconds_left,
       if(period > 4, 300, 720) - seconds_left AS period_seconds,
       720 * least(greatest(period - 1, 0), 4) + 300 * greatest(period - 5, 0) + period_seconds
           AS game_seconds
FROM timed
