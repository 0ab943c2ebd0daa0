WITH kept AS MATERIALIZED (
    SELECT game_id, game_date, season, league_id, contains(matchup, ' vs. ') AS at_home,
           {{as_integer team_id}} AS team, {{as_integer pts}} AS scored
    FROM {{game_log_rows true}}
    WHERE game_date IS NOT NULL AND {{as_double team_id}} % 1 = 0 AND {{as_double pts}} % 1 = 0
      AND (contains(matchup, ' vs. ') OR contains(matchup, ' @ '))
),
sides AS (
    FROM (SELECT DISTINCT game_id, at_home, team, scored FROM kept)
    QUALIFY count(*) OVER (PARTITION BY game_id, at_home) = 1
),
filed AS (
    SELECT game_id, league_id, season, game_date FROM kept
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date, season, league_id) = 1
)
SELECT filed.*, home.team AS home_team_id, away.team AS away_team_id,
       home.scored AS home_pts, away.scored AS away_pts
FROM filed JOIN sides home USING (game_id) JOIN sides away USING (game_id)
WHERE home.at_home AND NOT away.at_home AND home.team <> away.team AND home.scored <> away.scored
