CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[T ][\d:.]+')
         THEN TRY_CAST($1 || 'Z' AS TIMESTAMPTZ)
     WHEN regexp_matches($1, '^\d{4}-\d\d-\d\d[T ]\d') THEN TRY_CAST($1 AS TIMESTAMPTZ) END
