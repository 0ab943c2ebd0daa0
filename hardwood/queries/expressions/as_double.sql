CASE WHEN regexp_full_match($1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
     THEN TRY_CAST($1 AS DOUBLE) END
