-- Per announced video path: messages, ready messages and broker time span.
WITH m AS (
  SELECT topic, "partition", "offset", timestamp, decode(value) AS t FROM manifest_log WHERE regexp_full_match(topic, '.*_data')
), j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) AS ok FROM m
), p AS (
  SELECT timestamp, json_extract_string(t, '$.video_path') AS video_path,
         json_extract_string(t, '$.status') AS status
  FROM j WHERE ok
)
SELECT video_path, count(*) AS messages, count(*) FILTER (WHERE status = 'ready_for_processing') AS ready,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM p WHERE video_path IS NOT NULL GROUP BY video_path
