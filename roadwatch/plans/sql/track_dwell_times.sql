-- Per camera and class, how many frames tracks stay in view, from first to last observation.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH t AS (
  SELECT camera, class_name, video_id, CAST(trunc(track_id) AS BIGINT) AS track, frame_id
  FROM detections
  WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
), d AS (
  SELECT DISTINCT camera, class_name, video_id, track,
         CAST(max(frame_id) OVER w AS BIGINT) - min(frame_id) OVER w + 1 AS dwell
  FROM t WINDOW w AS (PARTITION BY video_id, track)
)
SELECT camera, class_name, count(*) AS tracks, min(dwell) AS min_frames,
       list_sort(list(dwell))[(count(*) + 1) // 2] AS median_frames, avg(dwell) AS mean_frames,
       list_sort(list(dwell))[(count(*) * 9 + 9) // 10] AS p90_frames, max(dwell) AS max_frames
FROM d
GROUP BY camera, class_name
