({{as_instant $1}} AT TIME ZONE 'America/New_York')::DATE
