-- Final result of the summary stream: the traffic summary over all rows.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH t AS (
  SELECT video_id, timestamp, frame_id, x_min, y_min, x_max, y_max,
         CAST(trunc(track_id) AS BIGINT) AS track_id, confiance, class_name, date, camera, period,
         (CAST(x_min AS DOUBLE) + CAST(x_max AS DOUBLE)) / 2 AS cx,
         (CAST(y_min AS DOUBLE) + CAST(y_max AS DOUBLE)) / 2 AS cy
  FROM detections
  WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
    AND period IN ('09:00_10:00', '10:00_11:00')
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
SELECT date, camera, period, class_name, vehicle_count, avg_x_velocity, avg_y_velocity, frame_count,
       CAST(vehicle_count AS DOUBLE) / frame_count AS density_score,
       vehicle_count / nullif(avg_x_velocity, 0.0) AS congestion_score
FROM (
  SELECT date, camera, period, class_name,
         count(DISTINCT track_id) AS vehicle_count,
         sum(x_delta) / count(*) / 30.0 AS avg_x_velocity,
         sum(y_delta) / count(*) / 30.0 AS avg_y_velocity,
         count(DISTINCT frame_id) AS frame_count
  FROM d
  GROUP BY date, camera, period, class_name
) s
