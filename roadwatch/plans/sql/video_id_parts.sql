-- Distinct video ids split from the right into camera, date, period start and end.
WITH v AS (SELECT DISTINCT video_id, string_split(video_id, '_') AS tok FROM detections)
SELECT video_id,
       CASE WHEN len(tok) >= 4 THEN array_to_string(tok[1:len(tok) - 3], '_') END AS camera,
       CASE WHEN len(tok) >= 3 THEN tok[-3] END AS date,
       CASE WHEN len(tok) >= 2 THEN tok[-2] END AS period_start,
       tok[-1] AS period_end
FROM v
