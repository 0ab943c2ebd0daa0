CASE WHEN lower(shotresult) IS DISTINCT FROM 'made' THEN 0
     WHEN actiontype ILIKE '%3pt%' THEN 3
     WHEN actiontype ILIKE '%2pt%' THEN 2
     WHEN actiontype ILIKE '%free%' THEN 1
     ELSE 0 END
