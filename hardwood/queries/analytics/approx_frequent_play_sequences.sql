WITH chains AS (
    SELECT list(lower(concat(actiontype, ':', shotresult))) OVER (
               PARTITION BY game_id, period ORDER BY play_no ROWS 3 PRECEDING) AS tokens
    FROM {{plays}}
)
SELECT array_to_string(tokens, ' > ') AS sequence, count(*) AS occurrences
FROM chains WHERE len(tokens) = 4 GROUP BY sequence
QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()
