-- Per camera, class and day: vehicles, observations, mean speed and the
-- change in vehicles since the previous day with that class.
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
), daily AS (
  SELECT camera, class_name, date, count(DISTINCT (video_id, track_id)) AS vehicles, count(*) AS observations,
         avg(sqrt((x_delta / 30.0) * (x_delta / 30.0) + (y_delta / 30.0) * (y_delta / 30.0))) AS mean_speed
  FROM d GROUP BY camera, class_name, date
)
SELECT camera, class_name, date, vehicles, observations, mean_speed,
       lag(vehicles) OVER w AS previous_vehicles, vehicles - lag(vehicles) OVER w AS vehicle_change
FROM daily
WINDOW w AS (PARTITION BY camera, class_name ORDER BY try_strptime(date, '%d-%m-%Y') NULLS FIRST, date)
