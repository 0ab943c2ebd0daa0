WITH sightings AS (
    SELECT player_id, ingested_at, min(team_id) AS team_id FROM {{player_profiles}}
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT *, row_number() OVER seen AS sighting_no, count(*) OVER (PARTITION BY player_id) AS total
    FROM sightings WINDOW seen AS (PARTITION BY player_id ORDER BY ingested_at)
    QUALIFY team_id IS DISTINCT FROM lag(team_id) OVER seen
)
SELECT player_id, row_number() OVER moved AS spell_no, team_id,
       ingested_at AS valid_from, lead(ingested_at) OVER moved AS valid_to,
       coalesce(lead(sighting_no) OVER moved, total + 1) - sighting_no AS sightings
FROM moves WINDOW moved AS (PARTITION BY player_id ORDER BY ingested_at)
