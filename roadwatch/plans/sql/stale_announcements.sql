-- Ready announcements whose video (read from the path) has no stored detections.
WITH m AS (
  SELECT topic, "partition", "offset", timestamp, decode(value) AS t FROM manifest_log WHERE regexp_full_match(topic, '.*_data')
), j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) AS ok FROM m
), r AS (
  SELECT json_extract_string(t, '$.video_path') AS video_path, timestamp
  FROM j WHERE ok AND json_extract_string(t, '$.status') = 'ready_for_processing'
    AND json_extract_string(t, '$.video_path') IS NOT NULL
), p AS (
  SELECT video_path, count(*) AS announcements, min(timestamp) AS first_announced FROM r GROUP BY video_path
), v AS (
  SELECT *, CASE WHEN regexp_full_match(video_path, '^.*/([^/]+)/Video_([^/]+)/vid_([^/]+)\.mp4$')
                 THEN regexp_extract(video_path, '^.*/([^/]+)/Video_([^/]+)/vid_([^/]+)\.mp4$', 1) || '_' ||
                      regexp_extract(video_path, '^.*/([^/]+)/Video_([^/]+)/vid_([^/]+)\.mp4$', 2) || '_' ||
                      regexp_extract(video_path, '^.*/([^/]+)/Video_([^/]+)/vid_([^/]+)\.mp4$', 3) END AS video_id
  FROM p
)
SELECT video_path, video_id, announcements, first_announced FROM v
WHERE NOT EXISTS (SELECT 1 FROM detections d WHERE d.video_id = v.video_id)
