-- Per day and column: position, type, present values and the day's rows.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH a AS (
  SELECT date, count(*) AS n,
         count(*) FILTER (WHERE video_id IS NOT NULL) AS c0,
         count(*) FILTER (WHERE timestamp IS NOT NULL) AS c1,
         count(*) FILTER (WHERE frame_id IS NOT NULL) AS c2,
         count(*) FILTER (WHERE x_min IS NOT NULL AND NOT lower(CAST(x_min AS VARCHAR)) LIKE '%nan') AS c3,
         count(*) FILTER (WHERE y_min IS NOT NULL AND NOT lower(CAST(y_min AS VARCHAR)) LIKE '%nan') AS c4,
         count(*) FILTER (WHERE x_max IS NOT NULL AND NOT lower(CAST(x_max AS VARCHAR)) LIKE '%nan') AS c5,
         count(*) FILTER (WHERE y_max IS NOT NULL AND NOT lower(CAST(y_max AS VARCHAR)) LIKE '%nan') AS c6,
         count(*) FILTER (WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan') AS c7,
         count(*) FILTER (WHERE confiance IS NOT NULL AND NOT lower(CAST(confiance AS VARCHAR)) LIKE '%nan') AS c8,
         count(*) FILTER (WHERE class_name IS NOT NULL) AS c9,
         count(*) FILTER (WHERE date IS NOT NULL) AS c10,
         count(*) FILTER (WHERE camera IS NOT NULL) AS c11,
         count(*) FILTER (WHERE period IS NOT NULL) AS c12
  FROM detections GROUP BY date
)
SELECT date, 1 AS position, 'video_id' AS "column", 'string' AS dtype, c0 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 2 AS position, 'timestamp' AS "column", 'string' AS dtype, c1 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 3 AS position, 'frame_id' AS "column", 'int' AS dtype, c2 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 4 AS position, 'x_min' AS "column", 'float' AS dtype, c3 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 5 AS position, 'y_min' AS "column", 'float' AS dtype, c4 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 6 AS position, 'x_max' AS "column", 'float' AS dtype, c5 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 7 AS position, 'y_max' AS "column", 'float' AS dtype, c6 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 8 AS position, 'track_id' AS "column", 'float' AS dtype, c7 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 9 AS position, 'confiance' AS "column", 'float' AS dtype, c8 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 10 AS position, 'class_name' AS "column", 'string' AS dtype, c9 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 11 AS position, 'date' AS "column", 'string' AS dtype, c10 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 12 AS position, 'camera' AS "column", 'string' AS dtype, c11 AS non_null, n AS rows FROM a
UNION ALL SELECT date, 13 AS position, 'period' AS "column", 'string' AS dtype, c12 AS non_null, n AS rows FROM a
