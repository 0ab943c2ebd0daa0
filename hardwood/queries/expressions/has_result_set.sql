coalesce(json_array_length({{as_json $1}}, '$.resultSets[0].headers') > 0
         AND json_array_length({{as_json $1}}, '$.resultSets[0].rowSet') > 0, false)
