SELECT *, action_pts - logged_pts AS difference FROM (
    SELECT game_id, team_id, pts AS logged_pts,
           (SELECT coalesce(sum(points), 0) FROM {{plays}} p
            WHERE p.game_id = g.game_id AND teamid = team_id)::BIGINT AS action_pts,
           (SELECT coalesce(sum({{points}}), 0) FROM game_actions a
            WHERE a.game_id = g.game_id AND teamid = team_id)::BIGINT AS stored_pts
    FROM {{team_games}} g
    WHERE game_id IN (SELECT game_id FROM game_actions)
)
