-- The actions of a relation of distinct game documents, before validation.
WITH listed AS (
    SELECT game_id, season, ingested_at,
           unnest(actions) AS action, generate_subscripts(actions, 1)::INT - 1 AS action_pos
    FROM (SELECT *, {{as_json raw_content}} -> '$.game.actions[*]' AS actions FROM $1)
),
fields AS (
    SELECT game_id, season, ingested_at, action_pos, lower(key) AS name, id, value ->> '$' AS text
    FROM listed LEFT JOIN json_each(action) ON true
),
texts AS (
    PIVOT fields ON name IN (
        actionnumber, ordernumber, clock, timeactual, period, periodtype, actiontype, subtype,
        description, qualifiers, descriptor, edited, isfieldgoal, istargetscorelastperiod, x, y,
        xlegacy, ylegacy, area, areadetail, side, shotdistance, shotresult, teamid, teamtricode,
        possession, scorehome, scoreaway, personid, playername, playernamei, personidsfilter,
        jumpballrecoveredname, jumpballrecoverdpersonid, jumpballwonplayername,
        jumpballwonpersonid, jumpballlostplayername, jumpballlostpersonid, shotactionnumber,
        reboundtotal, rebounddefensivetotal, reboundoffensivetotal, pointstotal, assistpersonid,
        assistplayernameinitial, assisttotal, officialid, foulpersonaltotal, foultechnicaltotal,
        fouldrawnpersonid, fouldrawnplayername, turnovertotal, stealpersonid, stealplayername,
        blockpersonid, blockplayername
    )
    USING arg_max_null(text, id) GROUP BY game_id, season, ingested_at, action_pos
)
SELECT game_id, season, ingested_at AS loaded_at, action_pos,
       {{as_instant timeactual}} AS action_timestamp,
       year({{new_york_date timeactual}})::INT AS year,
       month({{new_york_date timeactual}})::TINYINT AS month,
       day({{new_york_date timeactual}})::TINYINT AS day,
       clock, timeactual, periodtype, actiontype, subtype, description, descriptor, edited, area,
       areadetail, side, shotresult, teamtricode, scorehome, scoreaway, COLUMNS('name'),
       {{as_integer COLUMNS('(number|legacy|total|[^_]id|^period|possession)$')}},
       {{as_integer replace(replace(COLUMNS('^is'), 'true', '1'), 'false', '0')}},
       {{as_double COLUMNS('^(x|y|shotdistance)$')}},
       {{as_json qualifiers}} ->> '$[*]' AS qualifiers,
       list_transform({{as_json personidsfilter}} ->> '$[*]', lambda item: {{as_integer item}})
           AS personidsfilter
FROM texts
