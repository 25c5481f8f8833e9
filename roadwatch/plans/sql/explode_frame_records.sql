-- One row per element of each frame record's box array, with camera, date
-- and period parsed from the right of the video id.
WITH boxes AS (
  SELECT video_id, timestamp, frame_id, unnest(detections) AS d FROM frame_records
), parts AS (
  SELECT *, string_split(video_id, '_') AS tok FROM boxes
)
SELECT video_id, timestamp, frame_id,
       d.x_min AS x_min, d.y_min AS y_min, d.x_max AS x_max, d.y_max AS y_max,
       d.track_id AS track_id, d.conf AS confiance, d.class_name AS class_name,
       CASE WHEN len(tok) >= 4 THEN array_to_string(tok[1:len(tok) - 3], '_') END AS camera,
       CASE WHEN len(tok) >= 3 THEN tok[-3] END AS date,
       CASE WHEN len(tok) >= 2 THEN tok[-2] || '_' || tok[-1] END AS period
FROM parts
