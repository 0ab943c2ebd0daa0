WITH records AS (
    SELECT league_id, season, team_id,
           count(*) FILTER (pts > pts_allowed) AS wins,
           count(*) FILTER (pts < pts_allowed) AS losses,
           count(*) FILTER (pts > pts_allowed AND at_home) AS home_wins,
           sum(pts - pts_allowed)::BIGINT AS point_diff,
           wins / count(*) AS win_pct,
           string_agg(if(pts > pts_allowed, 'W', 'L'), '' ORDER BY game_date, game_id) AS form
    FROM {{team_games}} GROUP BY league_id, season, team_id
)
SELECT * EXCLUDE (form),
       rank() OVER (PARTITION BY league_id, season ORDER BY win_pct DESC) AS place,
       length(list_max(string_split(form, 'L'))) AS longest_win_streak,
       length(rtrim(form, 'L')) - length(rtrim(form, 'W')) AS current_streak,
       length(replace(right(form, 10), 'L', '')) AS last10_wins
FROM records
