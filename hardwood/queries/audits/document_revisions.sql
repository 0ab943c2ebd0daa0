WITH usable AS (SELECT DISTINCT * FROM game_documents WHERE {{listed_actions raw_content}} > 0),
actions AS MATERIALIZED (
    SELECT game_id, loaded_at, actionnumber,
           (personid, teamid, actiontype, shotresult, period, clock) AS content
    FROM {{typed_actions usable}}
    WHERE actionnumber IS NOT NULL AND period IS NOT NULL
    QUALIFY action_pos = max(action_pos) OVER (PARTITION BY game_id, loaded_at, actionnumber)
),
versions AS (
    SELECT game_id, ingested_at,
           lag(ingested_at) OVER (PARTITION BY game_id ORDER BY ingested_at) AS previous_at
    FROM usable QUALIFY previous_at IS NOT NULL
),
compared AS (
    SELECT v.game_id, ingested_at, previous_at, actionnumber,
           any_value(content) FILTER (loaded_at = ingested_at) AS later,
           any_value(content) FILTER (loaded_at = previous_at) AS earlier
    FROM versions v
    LEFT JOIN actions a ON a.game_id = v.game_id AND loaded_at IN (ingested_at, previous_at)
    GROUP BY ALL
)
SELECT game_id, ingested_at, previous_at,
       count(later) FILTER (earlier IS NULL) AS added,
       count(earlier) FILTER (later IS NULL) AS removed,
       count(later) FILTER (earlier IS NOT NULL AND later IS DISTINCT FROM earlier) AS changed,
       count(later) FILTER (later IS NOT DISTINCT FROM earlier) AS unchanged
FROM compared GROUP BY ALL
