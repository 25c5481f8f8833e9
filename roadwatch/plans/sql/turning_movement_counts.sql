-- Tracks by the picture zones in which they are first and last seen.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH t AS (
  SELECT date, camera, period, class_name, video_id, CAST(trunc(track_id) AS BIGINT) AS track,
         frame_id, x_min, y_min, x_max, y_max,
         (CAST(x_min AS DOUBLE) + CAST(x_max AS DOUBLE)) / 2 AS cx,
         (CAST(y_min AS DOUBLE) + CAST(y_max AS DOUBLE)) / 2 AS cy
  FROM detections
  WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
), z AS (
  SELECT *, CASE WHEN NOT lower(CAST(cx + cy AS VARCHAR)) LIKE '%nan' THEN
    3 * CAST(floor(least(greatest(cy / 160, 0), 2)) AS INT) + CAST(floor(least(greatest(cx / 160, 0), 2)) AS INT) END AS zone
  FROM t
), e AS (
  SELECT *, first_value(zone) OVER w AS entry_zone, last_value(zone) OVER w AS exit_zone
  FROM z
  WINDOW w AS (PARTITION BY video_id, track
               ORDER BY frame_id NULLS FIRST, x_min NULLS FIRST, y_min NULLS FIRST, x_max NULLS FIRST, y_max NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT date, camera, period, class_name, entry_zone, exit_zone, count(DISTINCT (video_id, track)) AS vehicles
FROM e
GROUP BY ALL
