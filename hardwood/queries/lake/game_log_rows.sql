-- The rows of the newest game logs, among those that meet a condition.
WITH newest AS {{newest_result_sets game_log_documents; $1}},
texts AS (
    PIVOT {{result_cells newest}} ON name IN (game_id, game_date, team_id, pts, matchup)
    USING any_value(text) GROUP BY league_id, season, row_no
)
SELECT * REPLACE (try_strptime(game_date, '%Y-%m-%d')::DATE AS game_date) FROM texts
WHERE game_id IS NOT NULL
