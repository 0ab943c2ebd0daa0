-- One row for each row and header in a relation of distinct, usable result-set documents.
WITH parsed AS (
    SELECT league_id, season, ingested_at,
           {{as_json raw_content}} ->> '$.resultSets[0].headers[*]' AS headers,
           {{as_json raw_content}} -> '$.resultSets[0].rowSet[*]' AS listed
    FROM $1
),
numbered AS (
    SELECT * EXCLUDE (listed), unnest(listed) ->> '$[*]' AS cells,
           generate_subscripts(listed, 1) AS row_no
    FROM parsed
)
SELECT league_id, season, ingested_at, row_no, lower(unnest(headers)) AS name, unnest(cells) AS text
FROM numbered
