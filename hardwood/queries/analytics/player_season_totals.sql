SELECT season, player_id, count(*) AS games,
       sum(COLUMNS(['pts', 'reb', 'ast', 'stl', 'blk', 'tov']))::BIGINT,
       sum(pts) / count(*) AS pts_per_game,
       max(pts) AS best_pts,
       {{ratio sum(fgm); sum(fga)}} AS pct_fg,
       {{ratio sum(ftm); sum(fta)}} AS pct_ft,
       count(*) FILTER (list_reverse_sort([pts, reb, ast, stl, blk])[2] >= 10) AS double_doubles
FROM {{credited_box_scores}} GROUP BY season, player_id
