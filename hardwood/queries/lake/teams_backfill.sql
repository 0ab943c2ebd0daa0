SELECT * FROM {{team_rows season IN ('2023-24', '2024-25')}} WHERE teamid IS NOT NULL
