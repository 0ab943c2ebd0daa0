CASE WHEN {{as_double $1}} IS NOT NULL
     THEN TRY_CAST(trunc(TRY_CAST($1 AS DECIMAL(38, 12))) AS BIGINT) END
