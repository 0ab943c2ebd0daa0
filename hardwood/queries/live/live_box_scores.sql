WITH actions AS MATERIALIZED {{live_current_actions}},
credits AS (
    SELECT game_id, personid AS player_id, actiontype, shotresult, false AS passed FROM actions
    UNION ALL
    SELECT game_id, assistpersonid, NULL, NULL, true FROM actions
)
SELECT game_id, player_id, sum({{points}})::BIGINT AS pts,
       count(*) FILTER (actiontype ILIKE '%rebound%') AS reb,
       count(*) FILTER (passed) AS ast,
       count(*) FILTER (actiontype ILIKE '%turnover%') AS tov,
       count(*) FILTER (actiontype ILIKE '%pt%') AS fga,
       count(*) FILTER (actiontype ILIKE '%pt%' AND shotresult ILIKE 'made') AS fgm
FROM credits WHERE player_id <> 0 GROUP BY ALL
