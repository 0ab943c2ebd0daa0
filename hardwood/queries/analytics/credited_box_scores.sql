WITH once AS {{plays}},
credits AS (
    SELECT game_id, personid AS player_id, 'own' AS role, actiontype, shotresult, points FROM once
    UNION ALL SELECT game_id, assistpersonid, 'ast', NULL, NULL, 0 FROM once
    UNION ALL SELECT game_id, stealpersonid, 'stl', NULL, NULL, 0 FROM once
    UNION ALL SELECT game_id, blockpersonid, 'blk', NULL, NULL, 0 FROM once
),
games AS (
    SELECT game_id, season, {{new_york_date timeactual}} AS game_date FROM once WHERE play_no = 1
)
SELECT game_id, player_id, season, game_date, sum(points)::BIGINT AS pts,
       count(*) FILTER (actiontype ILIKE '%rebound%') AS reb,
       count(*) FILTER (role = 'ast') AS ast,
       count(*) FILTER (role = 'stl') AS stl,
       count(*) FILTER (role = 'blk') AS blk,
       count(*) FILTER (actiontype ILIKE '%turnover%') AS tov,
       count(*) FILTER (actiontype ILIKE '%pt%') AS fga,
       count(*) FILTER (actiontype ILIKE '%pt%' AND shotresult ILIKE 'made') AS fgm,
       count(*) FILTER (actiontype ILIKE '%free%') AS fta,
       count(*) FILTER (actiontype ILIKE '%free%' AND shotresult ILIKE 'made') AS ftm
FROM credits JOIN games USING (game_id) WHERE player_id <> 0 GROUP BY ALL
