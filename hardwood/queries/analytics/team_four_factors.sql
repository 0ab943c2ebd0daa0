WITH own AS (
    FROM {{plays}} WHERE teamid IS NOT NULL AND game_id IN (SELECT game_id FROM {{two_team_games}})
),
rebounds_against AS (
    SELECT played.season, played.teamid, count(other.game_id) AS opp_dreb
    FROM (SELECT DISTINCT season, teamid, game_id FROM own) played
    LEFT JOIN own other
      ON other.game_id = played.game_id AND other.teamid <> played.teamid
     AND other.actiontype ILIKE 'rebound' AND other.subtype ILIKE 'defensive'
    GROUP BY ALL
),
totals AS (
    SELECT season, teamid, count(DISTINCT game_id) AS games,
           count(*) FILTER (actiontype ILIKE '%pt%') AS fga,
           count(*) FILTER (actiontype ILIKE '%free%') AS fta,
           count(*) FILTER (actiontype ILIKE '%turnover%') AS tov,
           count(*) FILTER (actiontype ILIKE '%pt%' AND shotresult ILIKE 'made') AS fgm,
           count(*) FILTER (actiontype ILIKE '%3pt%' AND shotresult ILIKE 'made') AS tpm,
           count(*) FILTER (actiontype ILIKE 'rebound' AND subtype ILIKE 'offensive') AS oreb
    FROM own GROUP BY ALL
)
SELECT t.season, t.teamid, games,
       {{ratio fgm + 0.5 * tpm; fga}} AS efg,
       {{ratio tov; fga + 0.44 * fta + tov}} AS tov_rate,
       {{ratio oreb; oreb + opp_dreb}} AS oreb_rate,
       {{ratio fta; fga}} AS ft_rate
FROM totals t
JOIN rebounds_against r ON r.teamid = t.teamid AND r.season IS NOT DISTINCT FROM t.season
