WITH oldest AS (
    SELECT game_id, {{as_json raw_content}} -> 'game' AS game FROM matchup_documents
    WHERE json_type(game) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingested_at) = 1
),
teams AS (SELECT game_id, game -> 'homeTeam' AS home, game -> 'awayTeam' AS away FROM oldest)
SELECT game_id,
       coalesce(nullif({{stripped concat(home ->> 'teamCity', ' ', home ->> 'teamName')}}, ''),
                'Local') AS home_full,
       coalesce(nullif({{stripped concat(away ->> 'teamCity', ' ', away ->> 'teamName')}}, ''),
                'Visitante') AS away_full,
       coalesce(home ->> 'teamTricode', 'HOME') AS home_tri,
       coalesce(away ->> 'teamTricode', 'AWAY') AS away_tri
FROM teams
