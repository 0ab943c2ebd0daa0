WITH clocked AS (
    SELECT game_id, play_no,
           regexp_extract(clock, 'PT(\d+)M(\d+\.?\d*)S', ['m', 's']) AS parts,
           60 * TRY_CAST(parts['m'] AS DOUBLE) + TRY_CAST(parts['s'] AS DOUBLE) AS seconds_left,
           720 * least(greatest(period - 1, 0), 4) + 300 * greatest(period - 5, 0)
               + greatest(if(period > 4, 300, 720) - seconds_left, 0) AS shown
    FROM {{plays}}
),
timed AS (
    SELECT s.*, max(shown) - if(start_action IS NULL, 0, max(shown) FILTER (play_no <= since))
               AS seconds
    FROM {{stint_spans}} s JOIN clocked c ON c.game_id = s.game_id AND play_no <= until
    GROUP BY s.game_id, teamid, personid, stint_no, start_action, end_action, since, until
)
SELECT game_id, teamid, personid, bool_or(start_action IS NULL) AS started, count(*) AS stints,
       sum(seconds) / 60 AS minutes
FROM timed GROUP BY ALL
