CASE WHEN $2 = 0 THEN 0 ELSE ($1)::DOUBLE / ($2) END
