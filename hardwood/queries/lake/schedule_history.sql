WITH usable AS (
    SELECT *, row_number() OVER in_order AS number, lead(ingested_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT *, {{as_json raw_content}} AS content FROM schedule_documents)
    WHERE len(content -> '$.leagueSchedule.gameDates[*].games[*]') > 0
    WINDOW in_order AS (PARTITION BY league_id, season ORDER BY ingested_at)
),
dates AS (
    SELECT * EXCLUDE (raw_content, content),
           unnest(content -> '$.leagueSchedule.gameDates[*]') AS listed
    FROM usable
),
games AS (SELECT *, unnest(listed -> '$.games[*]') AS game FROM dates),
listings AS (
    SELECT DISTINCT number, ingested_at, next_at, struct_pack(
        league_id,
        season,
        game_id := game ->> 'gameId',
        game_date := try_strptime(listed ->> 'gameDate', '%m/%d/%Y %H:%M:%S')::DATE,
        game_status := {{as_integer game ->> 'gameStatus'}},
        tipoff_at := {{as_instant game ->> 'gameDateTimeUTC'}},
        series_text := game ->> 'seriesText',
        home_team_id := {{as_integer game ->> '$.homeTeam.teamId'}},
        home_tricode := game ->> '$.homeTeam.teamTricode',
        away_team_id := {{as_integer game ->> '$.awayTeam.teamId'}},
        away_tricode := game ->> '$.awayTeam.teamTricode') AS listing
    FROM games
),
stretches AS (
    SELECT *, number - row_number() OVER (PARTITION BY listing ORDER BY number) AS stretch
    FROM listings
)
SELECT listing.*, * EXCLUDE (listing) FROM (
    SELECT listing, min(ingested_at) AS ingested_at, last(next_at ORDER BY number) AS valid_to,
           count(*) AS documents
    FROM stretches GROUP BY listing, stretch
)
