-- The gold rows that the daily load of one run date produces.
WITH wanted AS (
    SELECT * REPLACE ('2025-26' AS season)
    FROM {{newest_game_documents (ingested_at AT TIME ZONE 'UTC')::DATE <= DATE '$1'}}
    WHERE game_id IN (
        SELECT game_id FROM {{listed_games (ingested_at AT TIME ZONE 'UTC')::DATE <= DATE '$1'}}
        WHERE game_status = 3 AND DATE '$1' - game_date BETWEEN 1 AND 3
    )
),
silver AS MATERIALIZED (
    SELECT * FROM {{typed_actions wanted}} WHERE actionnumber IS NOT NULL AND period IS NOT NULL
)
SELECT * FROM {{box_scores_of silver; action_pos}}
