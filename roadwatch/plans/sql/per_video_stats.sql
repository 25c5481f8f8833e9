-- Per video: frames, rows, tracked rows and distinct tracks.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
SELECT video_id, count(DISTINCT frame_id) AS frames, count(*) AS rows,
       count(*) FILTER (WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan') AS tracked_rows,
       count(DISTINCT CASE WHEN track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan' THEN CAST(trunc(track_id) AS BIGINT) END) AS tracks
FROM detections GROUP BY video_id
