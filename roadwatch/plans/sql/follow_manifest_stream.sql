-- Every message followed from the stream, with broker time and decoded fields.
WITH m AS (
  SELECT topic, "partition", "offset", timestamp, decode(value) AS t FROM manifest_log WHERE regexp_full_match(topic, '.*_data')
), j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) AS ok FROM m
)
SELECT topic, "partition", "offset", timestamp AS broker_time,
       CASE WHEN ok THEN json_extract_string(t, '$.video_path') END AS video_path,
       CASE WHEN ok THEN json_extract_string(t, '$.period') END AS period,
       CASE WHEN ok THEN json_extract_string(t, '$.camera') END AS camera,
       CASE WHEN ok THEN json_extract_string(t, '$.date') END AS date,
       CASE WHEN ok THEN json_extract_string(t, '$.timestamp') END AS timestamp,
       CASE WHEN ok THEN json_extract_string(t, '$.status') END AS status
FROM j
