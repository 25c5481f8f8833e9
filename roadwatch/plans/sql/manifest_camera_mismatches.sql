-- Decoded messages whose camera field is null or differs from the topic's camera.
WITH m AS (
  SELECT topic, "partition", "offset", timestamp, decode(value) AS t FROM manifest_log WHERE regexp_full_match(topic, '.*_data')
), j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) AS ok FROM m
), p AS (
  SELECT topic, "partition", "offset", regexp_replace(topic, '_data$', '') AS topic_camera,
         json_extract_string(t, '$.camera') AS message_camera
  FROM j WHERE ok
)
SELECT * FROM p WHERE message_camera IS NULL OR message_camera <> topic_camera
