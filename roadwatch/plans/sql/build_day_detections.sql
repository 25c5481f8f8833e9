-- Frame records exploded to tracked rows with motion, in stored column order.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH e AS (
  SELECT video_id, timestamp, frame_id, unnest(detections) AS b FROM frame_records
), boxes AS (
  SELECT video_id, timestamp, frame_id, b.x_min AS x_min, b.y_min AS y_min, b.x_max AS x_max, b.y_max AS y_max,
         b.track_id AS track_id, b.conf AS confiance, b.class_name AS class_name,
         CASE WHEN len(string_split(video_id, '_')) >= 4
              THEN array_to_string(string_split(video_id, '_')[1:len(string_split(video_id, '_')) - 3], '_') END AS camera,
         string_split(video_id, '_')[-3] AS date,
         string_split(video_id, '_')[-2] || '_' || string_split(video_id, '_')[-1] AS period
  FROM e
), t AS (
  SELECT video_id, timestamp, frame_id, x_min, y_min, x_max, y_max,
         CAST(trunc(track_id) AS BIGINT) AS track_id, confiance, class_name, date, camera, period,
         (CAST(x_min AS DOUBLE) + CAST(x_max AS DOUBLE)) / 2 AS cx,
         (CAST(y_min AS DOUBLE) + CAST(y_max AS DOUBLE)) / 2 AS cy
  FROM boxes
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
SELECT video_id, timestamp, frame_id, x_min, y_min, x_max, y_max, track_id, confiance, class_name,
       x_delta, y_delta, x_delta / 30.0 AS x_velocity, y_delta / 30.0 AS y_velocity, date, camera, period
FROM d
