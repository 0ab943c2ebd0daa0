WITH newest AS {{newest_game_documents true}},
nulls AS (
    SELECT 'actions' AS dataset, * FROM (UNPIVOT (
        SELECT count_if(COLUMNS(['game_id', 'actionnumber', 'period']) IS NULL)
        FROM {{typed_actions newest}}) ON COLUMNS(*))
    UNION ALL
    SELECT 'stored_actions', * FROM (UNPIVOT (
        SELECT count_if(COLUMNS(['game_id', 'actionnumber', 'period']) IS NULL)
        FROM game_actions) ON COLUMNS(*))
    UNION ALL
    SELECT 'players', * FROM (UNPIVOT (
        SELECT count_if(COLUMNS(['player_id', 'season']) IS NULL)
        FROM {{player_rows season IN ('2023-24', '2024-25'); 2026-03-10}}) ON COLUMNS(*))
    UNION ALL
    SELECT 'teams', * FROM (UNPIVOT (
        SELECT count_if(COLUMNS(['teamid', 'season']) IS NULL)
        FROM {{team_rows season IN ('2023-24', '2024-25')}}) ON COLUMNS(*))
    UNION ALL
    SELECT 'box_scores', * FROM (UNPIVOT (
        SELECT count_if(COLUMNS(['game_id', 'player_id', 'pts', 'season']) IS NULL)
        FROM {{player_box_scores}}) ON COLUMNS(*))
)
SELECT dataset, name AS column_name, 'null_values' AS problem, value::BIGINT AS null_count
FROM nulls WHERE value > 0
UNION ALL
SELECT 'stored_actions', unnest(['action_timestamp', 'year', 'month', 'day']),
       'missing_column', NULL
