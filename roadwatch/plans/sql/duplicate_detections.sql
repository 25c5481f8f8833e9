-- Tracked (video, track, frame) keys with more than one row.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
SELECT video_id, CAST(trunc(track_id) AS BIGINT) AS track_id, frame_id, count(*) AS copies,
       count(DISTINCT (x_min, y_min, x_max, y_max)) AS distinct_boxes
FROM detections
WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
GROUP BY video_id, CAST(trunc(track_id) AS BIGINT), frame_id
HAVING count(*) > 1
