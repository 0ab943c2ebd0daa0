-- The distinct, unvalidated teams of the documents that meet a condition.
WITH newest AS {{newest_result_sets team_documents; $1}},
cells AS (
    SELECT *, bool_or(name = 'abbreviation') OVER (PARTITION BY league_id, season) AS abbreviated
    FROM {{result_cells newest}}
),
texts AS (
    PIVOT cells ON name IN (
        teamcity, teamname, abbreviation, teamslug, leagueid, conference, division,
        playoffseeding, clinchindicator, record, conferencerecord, divisionrecord, home, road,
        l10, last10home, last10road, ot, threeptsorless, tenptsormore, strlonghomestreak,
        strlongroadstreak, strcurrenthomestreak, strcurrentroadstreak, strcurrentstreak,
        aheadathalf, behindathalf, tiedathalf, aheadatthird, behindatthird, tiedatthird,
        score100pts, oppscore100pts, oppover500, leadinfgpct, leadinreb, fewerturnovers, neutral,
        jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, 'dec',
        score_80_plus, opp_score_80_plus, score_below_80, opp_score_below_80,
        vseast, vsatlantic, vscentral, vssoutheast, vswest, vsnorthwest, vspacific, vssouthwest
    )
    USING any_value(text) GROUP BY league_id, season, row_no, ingested_at, abbreviated
),
integers AS (
    PIVOT cells ON name IN (
        teamid, leaguerank, playoffrank, clinchedconferencetitle, clincheddivisiontitle,
        clinchedplayoffbirth, clinchedplayin, clinchedpostseason, eliminatedconference,
        eliminateddivision, wins, losses, longhomestreak, longroadstreak, longwinstreak,
        longlossstreak, currenthomestreak, currentroadstreak, currentstreak, totalpoints,
        opptotalpoints, difftotalpoints
    )
    USING any_value({{as_integer text}}) GROUP BY league_id, season, row_no
),
doubles AS (
    PIVOT cells ON name IN (
        winpct, conferencegamesback, divisiongamesback, leaguegamesback, pointspg, opppointspg,
        diffpointspg
    )
    USING any_value({{as_double text}}) GROUP BY league_id, season, row_no
)
SELECT DISTINCT * EXCLUDE (league_id, row_no, ingested_at, abbreviated)
           REPLACE (if(abbreviated, abbreviation, teamslug) AS abbreviation),
       teamcity || ' ' || teamname AS full_name,
       'https://cdn.example/logos/' || teamid || '.svg' AS logo_url,
       {{utc_date ingested_at}} AS ingested_date
FROM texts
JOIN integers USING (league_id, season, row_no)
JOIN doubles USING (league_id, season, row_no)
