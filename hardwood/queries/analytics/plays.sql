-- Each stored action once, with its points and its place in play order.
SELECT *, {{points}} AS points,
       row_number() OVER (PARTITION BY game_id ORDER BY ordernumber NULLS LAST, actionnumber)
           AS play_no
FROM (SELECT DISTINCT ON (game_id, actionnumber) * FROM game_actions)
