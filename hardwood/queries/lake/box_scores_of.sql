-- The gold rows of a relation of actions, given the order that decides a game's first action.
WITH codes AS (SELECT DISTINCT game_id, teamtricode AS code FROM $1 WHERE teamtricode <> ''),
games AS (
    SELECT game_id, season, {{new_york_date timeactual}} AS game_date FROM $1
    WHERE game_id IN (SELECT game_id FROM codes)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY $2) = 1
),
lines AS (
    SELECT game_id, personid AS player_id, playername AS player_name, teamtricode AS team,
           sum({{points}})::BIGINT AS pts,
           count(*) FILTER (actiontype ILIKE '%rebound%') AS reb,
           count(stealpersonid) AS stl,
           count(blockpersonid) AS blk,
           coalesce(sum(turnovertotal), 0)::BIGINT AS tov,
           count(*) FILTER (actiontype ILIKE '%pt%') AS fga,
           count(*) FILTER (actiontype ILIKE '%pt%' AND shotresult ILIKE 'made') AS fgm,
           count(*) FILTER (actiontype ILIKE '%3pt%') AS "3pa",
           count(*) FILTER (actiontype ILIKE '%3pt%' AND shotresult ILIKE 'made') AS "3pm",
           count(*) FILTER (actiontype ILIKE '%free%') AS fta,
           count(*) FILTER (actiontype ILIKE '%free%' AND shotresult ILIKE 'made') AS ftm
    FROM $1 WHERE personid <> 0 GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM $1 a
        WHERE a.game_id = lines.game_id AND a.assistpersonid = lines.player_id) AS ast,
       (SELECT if(count(*) = 1, 'Unknown', min(code) FILTER (code IS DISTINCT FROM lines.team))
        FROM codes WHERE codes.game_id = lines.game_id) AS opponent,
       {{ratio fgm; fga}} AS pct_fg,
       {{ratio "3pm"; "3pa"}} AS pct_3,
       {{ratio ftm; fta}} AS pct_ft,
       0 AS plus_minus
FROM lines JOIN games USING (game_id)
