-- Every person and vehicle whose boxes overlap in a video: first and last frame, number of
-- frames and greatest overlap.
WITH t AS (
  SELECT DISTINCT video_id, frame_id, CAST(trunc(track_id) AS BIGINT) AS track_id, class_name,
         CAST(x_min AS DOUBLE) AS x0, CAST(y_min AS DOUBLE) AS y0, CAST(x_max AS DOUBLE) AS x1, CAST(y_max AS DOUBLE) AS y1
  FROM detections
  WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan' AND class_name IS NOT NULL
    AND isfinite(x_min) AND isfinite(y_min) AND isfinite(x_max) AND isfinite(y_max)
), m AS (
  SELECT p.video_id, p.track_id AS person_track, v.track_id AS vehicle_track, p.frame_id,
         least(p.x1, v.x1) - greatest(p.x0, v.x0) AS w, least(p.y1, v.y1) - greatest(p.y0, v.y0) AS h,
         (p.x1 - p.x0) * (p.y1 - p.y0) + (v.x1 - v.x0) * (v.y1 - v.y0) AS areas
  FROM t p JOIN t v USING (video_id, frame_id)
  WHERE p.class_name = 'person' AND v.class_name <> 'person' AND p.track_id <> v.track_id
)
SELECT video_id, person_track, vehicle_track, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       count(DISTINCT frame_id) AS frames, max(w * h / (areas - w * h)) AS max_iou
FROM m
WHERE w > 0 AND h > 0
GROUP BY video_id, person_track, vehicle_track
