-- Every delivery of a play, typed.
WITH fields AS (
    SELECT seq, arrived_at, game_id, lower(key) AS name, id, value ->> '$' AS text
    FROM {{live_objects}}, json_each(action) WHERE game_id IS NOT NULL
),
texts AS (
    PIVOT fields ON name IN (
        actionnumber, period, clock, actiontype, shotresult, teamid, personid, assistpersonid,
        shotactionnumber, timeactual
    )
    USING arg_max_null(text, id) GROUP BY seq, arrived_at, game_id
)
SELECT seq, arrived_at, game_id, clock, actiontype, shotresult,
       {{as_instant timeactual}} AS action_timestamp,
       {{as_integer COLUMNS('number|period|teamid|personid')}}
FROM texts WHERE {{as_integer actionnumber}} IS NOT NULL
