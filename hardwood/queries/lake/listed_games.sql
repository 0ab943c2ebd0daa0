-- The games of each league season's newest usable schedule, among those that meet a condition.
WITH newest AS (
    SELECT league_id, season, {{as_json raw_content}} AS content FROM schedule_documents
    WHERE len(content -> '$.leagueSchedule.gameDates[*].games[*]') > 0 AND $1
    QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY ingested_at DESC) = 1
),
dates AS (
    SELECT league_id, season, unnest(content -> '$.leagueSchedule.gameDates[*]') AS listed
    FROM newest
),
games AS (SELECT *, unnest(listed -> '$.games[*]') AS game FROM dates)
SELECT league_id, season, game ->> 'gameId' AS game_id,
       try_strptime(listed ->> 'gameDate', '%m/%d/%Y %H:%M:%S')::DATE AS game_date,
       {{as_integer game ->> 'gameStatus'}} AS game_status,
       {{as_integer game ->> '$.homeTeam.teamId'}} AS home_team_id,
       {{as_integer game ->> '$.awayTeam.teamId'}} AS away_team_id
FROM games
