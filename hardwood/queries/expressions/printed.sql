CASE WHEN json_exists(action, '$.$1') THEN coalesce(action ->> '$1', 'None') ELSE '$2' END
