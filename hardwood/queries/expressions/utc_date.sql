($1 AT TIME ZONE 'UTC')::DATE
