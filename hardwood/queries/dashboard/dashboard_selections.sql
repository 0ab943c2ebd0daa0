WITH gold AS MATERIALIZED (
    SELECT *, {{stripped game_id}} AS shown_id,
           max(game_date) OVER (PARTITION BY season) AS latest_date
    FROM {{player_box_scores}} WHERE season IS NOT NULL
),
labels AS (
    SELECT season, shown_id AS chosen_game,
           least(team, opponent) || ' vs ' || greatest(team, opponent)
               || strftime(game_date, ' (%d/%m)') AS label
    FROM gold WHERE team <> ''
    QUALIFY row_number() OVER (
        PARTITION BY season, shown_id ORDER BY team, opponent, game_date NULLS LAST) = 1
),
selected AS (
    FROM gold
    UNION ALL BY NAME SELECT *, game_date AS chosen_day FROM gold WHERE game_date IS NOT NULL
    UNION ALL BY NAME SELECT *, shown_id AS chosen_game FROM gold
),
picked AS (
    SELECT *, count(*) OVER chosen AS records, count(DISTINCT shown_id) OVER chosen AS games,
           row_number() OVER (chosen ORDER BY pts DESC, game_id, player_id, player_name, team)
               AS pick
    FROM selected WINDOW chosen AS (PARTITION BY season, chosen_day, chosen_game)
)
SELECT season, chosen_day, chosen_game, if(chosen_game IS NULL, 'All games', label) AS label,
       records, games, latest_date, pick, shown_id AS game_id, player_id::VARCHAR AS player_id,
       player_name, caption, pts, COLUMNS('^r_'), fg_text
FROM {{comparison_cards picked}} LEFT JOIN labels USING (season, chosen_game)
WHERE pick <= 4
