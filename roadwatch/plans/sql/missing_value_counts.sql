-- Per day, missing values in the columns the checks require.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH a AS (
  SELECT date,
         count(*) FILTER (WHERE track_id IS NULL OR lower(CAST(track_id AS VARCHAR)) LIKE '%nan') AS t,
         count(*) FILTER (WHERE class_name IS NULL) AS c,
         count(*) FILTER (WHERE camera IS NULL) AS cam,
         count(*) FILTER (WHERE period IS NULL) AS p
  FROM detections GROUP BY date
)
SELECT date, 'track_id' AS "column", t AS missing FROM a
UNION ALL SELECT date, 'class_name', c FROM a
UNION ALL SELECT date, 'camera', cam FROM a
UNION ALL SELECT date, 'period', p FROM a
