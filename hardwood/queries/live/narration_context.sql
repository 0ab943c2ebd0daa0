WITH calls AS (
    SELECT narration_id, game_id,
           list_concat(
               ['You are a live basketball commentator.'],
               list(coalesce(reply, '(no commentary)')) OVER (
                   PARTITION BY game_id ORDER BY narration_id
                   ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
               [prompt]) AS contents
    FROM narrations
),
messages AS (
    SELECT *, unnest(contents) AS content, generate_subscripts(contents, 1)::INT AS position
    FROM calls
)
SELECT narration_id, position, game_id,
       CASE position WHEN 1 THEN 'system' WHEN len(contents) THEN 'user' ELSE 'assistant' END
           AS role,
       content
FROM messages
