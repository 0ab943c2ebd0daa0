SELECT season,
       row_number() OVER (ORDER BY season DESC NULLS LAST) AS position,
       count(*) AS records,
       count(DISTINCT {{stripped game_id}}) AS games,
       latest_date,
       count(*) FILTER (game_date = latest_date) AS latest_day_records
FROM (SELECT *, max(game_date) OVER (PARTITION BY season) AS latest_date FROM {{player_box_scores}})
GROUP BY season, latest_date
