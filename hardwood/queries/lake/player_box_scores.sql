SELECT * FROM {{box_scores_of game_actions; ordernumber NULLS LAST, actionnumber}}
