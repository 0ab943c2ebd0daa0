WITH margins AS (
    SELECT *, lag(margin) OVER (PARTITION BY game_id, margin = 0 ORDER BY play_no) AS last_lead
    FROM {{score_margins}}
)
SELECT game_id, team_a, team_b,
       count(*) FILTER (margin * last_lead < 0) AS lead_changes,
       count(*) FILTER (margin = 0) AS times_tied,
       greatest(max(margin), 0) AS biggest_lead_a,
       greatest(max(-margin), 0) AS biggest_lead_b,
       coalesce(arg_max(margin, play_no), 0) AS final_margin
FROM {{two_team_games}} LEFT JOIN margins USING (game_id) GROUP BY ALL
