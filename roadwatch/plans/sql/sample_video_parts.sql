-- Per day, the least video id and its parts.
WITH s AS (SELECT date, min(video_id) AS video_id FROM detections GROUP BY date),
t AS (SELECT *, string_split(video_id, '_') AS tok FROM s)
SELECT date, video_id,
       CASE WHEN len(tok) >= 4 THEN array_to_string(tok[1:len(tok) - 3], '_') END AS camera,
       CASE WHEN len(tok) >= 3 THEN tok[-3] END AS date_part,
       CASE WHEN len(tok) >= 2 THEN tok[-2] END AS period_start,
       tok[-1] AS period_end
FROM t
