-- The converted rows of a relation of player documents.
WITH texts AS (
    PIVOT {{result_cells $1}} ON name IN (
        player_id, player_name, team_id, team_abbreviation, age, player_height,
        player_height_inches, player_weight, college, country, draft_year, draft_round,
        draft_number, gp, pts, reb, ast, net_rating, oreb_pct, dreb_pct, usg_pct, ts_pct, ast_pct
    )
    USING any_value(text) GROUP BY league_id, season, ingested_at, row_no
)
SELECT season, ingested_at, player_name, team_abbreviation, player_height, player_weight, college,
       country, COLUMNS('^draft_'),
       {{as_integer COLUMNS('^(player_id|team_id|gp)$')}},
       {{as_double COLUMNS('^(age|player_height_inches|pts|reb|ast|net_rating|.*_pct)$')}}
FROM texts
