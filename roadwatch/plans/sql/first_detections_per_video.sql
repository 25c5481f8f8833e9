-- The first 50 tracked rows of every video in frame order.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH t AS (SELECT video_id, frame_id, CAST(trunc(track_id) AS BIGINT) AS track_id, x_min, y_min, x_max, y_max, confiance, class_name FROM detections WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'), p AS (
  SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY frame_id NULLS FIRST, track_id NULLS FIRST, x_min NULLS FIRST, y_min NULLS FIRST, x_max NULLS FIRST, y_max NULLS FIRST, confiance NULLS FIRST, class_name NULLS FIRST) AS position,
         frame_id, track_id, class_name
  FROM t
)
SELECT * FROM p WHERE position <= 50
