-- Rows whose track id is neither null nor NaN, the id as a whole number.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
SELECT video_id, timestamp, frame_id, x_min, y_min, x_max, y_max,
       CAST(trunc(track_id) AS BIGINT) AS track_id, confiance, class_name, date, camera, period
FROM detections
WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
