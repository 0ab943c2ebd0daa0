WITH sides AS (
    SELECT game_id, season, unnest([team_a, team_b]) AS side, unnest([team_b, team_a]) AS opponent
    FROM {{two_team_games}} JOIN {{plays}} USING (game_id) WHERE play_no = 1
)
SELECT season, side AS teamid, count(DISTINCT game_id) AS games,
       count(*) / 2 / count(DISTINCT game_id) AS pace,
       100 * coalesce(avg(points) FILTER (p.teamid = side), 0) AS offensive_rating,
       100 * coalesce(avg(points) FILTER (p.teamid = opponent), 0) AS defensive_rating,
       offensive_rating - defensive_rating AS net_rating
FROM sides JOIN {{game_possessions}} p USING (game_id)
WHERE p.teamid IN (side, opponent)
GROUP BY season, side
