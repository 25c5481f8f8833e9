-- Messages with invalid JSON or a missing field.
WITH m AS (
  SELECT topic, "partition", "offset", timestamp, decode(value) AS t FROM manifest_log WHERE regexp_full_match(topic, '.*_data')
), j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', false) AS ok FROM m
), r AS (
  SELECT topic, "partition", "offset", t AS value_text,
         CASE WHEN NOT ok THEN 'invalid_json'
              WHEN json_extract_string(t, '$.video_path') IS NULL OR json_extract_string(t, '$.period') IS NULL
                OR json_extract_string(t, '$.camera') IS NULL OR json_extract_string(t, '$.date') IS NULL
                OR json_extract_string(t, '$.timestamp') IS NULL OR json_extract_string(t, '$.status') IS NULL
              THEN 'missing_field' END AS reason
  FROM j
)
SELECT topic, "partition", "offset", reason, value_text FROM r WHERE reason IS NOT NULL
