-- One row per track: classes, frame span, observations, missed frames,
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
-- net centre shift and mean velocity.
WITH t AS (
  SELECT video_id, timestamp, frame_id, x_min, y_min, x_max, y_max,
         CAST(trunc(track_id) AS BIGINT) AS track_id, confiance, class_name, date, camera, period,
         (CAST(x_min AS DOUBLE) + CAST(x_max AS DOUBLE)) / 2 AS cx,
         (CAST(y_min AS DOUBLE) + CAST(y_max AS DOUBLE)) / 2 AS cy
  FROM detections
  WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
), l AS (
  SELECT *, lag(cx) OVER w AS pcx, lag(cy) OVER w AS pcy
  FROM t
  WINDOW w AS (PARTITION BY video_id, track_id
               ORDER BY frame_id NULLS FIRST, x_min NULLS FIRST, y_min NULLS FIRST, x_max NULLS FIRST,
                        y_max NULLS FIRST, confiance NULLS FIRST, class_name NULLS FIRST,
                        timestamp NULLS FIRST)
), d AS (
  SELECT *, CASE WHEN pcx IS NOT NULL THEN cx - pcx ELSE 0.0 END AS x_delta,
            CASE WHEN pcy IS NOT NULL THEN cy - pcy ELSE 0.0 END AS y_delta
  FROM l
)
SELECT video_id, track_id, list_sort(list(DISTINCT class_name) FILTER (WHERE class_name IS NOT NULL)) AS classes,
       min(frame_id) AS first_frame, max(frame_id) AS last_frame, count(*) AS observations,
       CAST(max(frame_id) AS BIGINT) - min(frame_id) + 1 - count(DISTINCT frame_id) AS missed_frames,
       sum(x_delta) AS x_shift, sum(y_delta) AS y_shift,
       sum(x_delta) / count(*) / 30.0 AS mean_x_velocity, sum(y_delta) / count(*) / 30.0 AS mean_y_velocity
FROM d
GROUP BY video_id, track_id
