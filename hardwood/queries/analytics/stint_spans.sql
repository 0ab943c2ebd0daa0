-- Each stint with the plays that it covers: from play number "since" up to "until".
WITH once AS (SELECT *, count(*) OVER (PARTITION BY game_id) + 1 AS game_end FROM {{plays}}),
own AS (SELECT * FROM once WHERE teamid IS NOT NULL AND personid <> 0),
substitutions AS (
    SELECT game_id, teamid, personid, game_end, play_no, actionnumber,
           subtype ILIKE 'in' AS on_court
    FROM own WHERE actiontype ILIKE 'substitution' AND lower(subtype) IN ('in', 'out')
),
states AS (
    SELECT game_id, teamid, personid, game_end, 0 AS play_no, NULL::BIGINT AS actionnumber,
           NOT coalesce(arg_min(on_court, substitutions.play_no), false) AS on_court
    FROM (SELECT DISTINCT game_id, teamid, personid, game_end FROM own)
    LEFT JOIN substitutions USING (game_id, teamid, personid, game_end)
    GROUP BY game_id, teamid, personid, game_end
    UNION ALL
    FROM substitutions
),
changes AS (
    FROM states
    QUALIFY on_court IS DISTINCT FROM
        lag(on_court) OVER (PARTITION BY game_id, teamid, personid ORDER BY play_no)
)
SELECT game_id, teamid, personid, count(*) FILTER (on_court) OVER player AS stint_no,
       actionnumber AS start_action, lead(actionnumber) OVER player AS end_action,
       greatest(play_no, 1) AS since, coalesce(lead(play_no) OVER player, game_end) AS until
FROM changes WINDOW player AS (PARTITION BY game_id, teamid, personid ORDER BY play_no)
QUALIFY on_court
