-- The published events, with their time of arrival but without their time of processing.
WITH named AS (
    SELECT *, coalesce(home_full, 'Equipo Local') AS home,
           coalesce(away_full, 'Equipo Visitante') AS away,
           if(json_exists(action, '$.clock'), action ->> 'clock', '00:00') AS written,
           replace(replace(replace(written, 'PT', ''), 'M', ':'), 'S', '') AS plain,
           string_split(plain, ':') AS parts
    FROM {{fact_sheets}} LEFT JOIN {{game_team_names}} USING (game_id)
)
SELECT seq, arrived_at, game_id, ai_input,
       home || ' vs ' || away AS game_name,
       home || ' ' || {{printed scoreHome; 0}} || ' - ' || {{printed scoreAway; 0}} || ' ' || away
           AS score_display,
       CASE WHEN NOT contains(written, 'PT') THEN written
            WHEN len(parts) = 1 THEN parts[1]
            ELSE repeat('0', 2 - length(parts[1])) || parts[1] || ':' || parts[2][:2] END AS clock,
       if(json_exists(action, '$.period'), {{as_integer action ->> 'period'}}, 0) AS period,
       if(json_exists(action, '$.description'), action ->> 'description', 'Acción de juego')
           AS description
FROM named WHERE description <> ''
