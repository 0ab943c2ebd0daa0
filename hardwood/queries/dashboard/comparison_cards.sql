-- A relation of box scores, with what their comparison cards show.
SELECT *, stl + blk AS def_actions,
       least(pts / 40, 1) AS r_pts, least(reb / 15, 1) AS r_reb, least(ast / 12, 1) AS r_ast,
       least((stl + blk) / 6, 1) AS r_def, pct_fg AS r_eff,
       printf('%.1f%%', pct_fg * 100) AS fg_text,
       coalesce(team, 'None') || ' vs ' || opponent AS caption,
       'https://cdn.example/headshots/' || player_id || '.png' AS headshot_url
FROM $1
