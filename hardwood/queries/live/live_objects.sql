-- The messages whose payload is a JSON object, with the game that they belong to.
SELECT seq, arrived_at, action,
       coalesce(nullif(action ->> 'gameId', ''), nullif(action ->> 'game_id', ''),
                nullif(message_key, '')) AS game_id
FROM (SELECT *, {{as_json payload}} AS action FROM live_messages)
WHERE json_type(action) = 'OBJECT'
