coalesce(json_array_length({{as_json $1}}, '$.game.actions'), 0)::BIGINT
