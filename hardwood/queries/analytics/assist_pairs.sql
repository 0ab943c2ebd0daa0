WITH pairs AS (
    SELECT season, assistpersonid AS passer_id, personid AS scorer_id,
           count(*) AS assists, sum(points)::BIGINT AS points
    FROM {{plays}}
    WHERE shotresult ILIKE 'made' AND personid <> 0 AND assistpersonid NOT IN (0, personid)
    GROUP BY ALL
)
SELECT p.*, p.assists / sum(p.assists) OVER (PARTITION BY p.season, p.passer_id) AS share,
       coalesce(back.assists, 0) AS returned
FROM pairs p
LEFT JOIN pairs back
  ON back.season IS NOT DISTINCT FROM p.season
 AND back.passer_id = p.scorer_id AND back.scorer_id = p.passer_id
