-- One manifest message per catalogued video of the expected periods.
WITH c AS (
  SELECT path, length,
         regexp_extract(path, '^file:/videos/cameras/([^/]+)/Video_([0-9]{2}-[0-9]{2}-[0-9]{4})/vid_([0-9]{2}:[0-9]{2}_[0-9]{2}:[0-9]{2})\.mp4$', ['camera', 'date', 'period']) AS g
  FROM video_files
  WHERE regexp_full_match(path, '^file:/videos/cameras/([^/]+)/Video_([0-9]{2}-[0-9]{2}-[0-9]{4})/vid_([0-9]{2}:[0-9]{2}_[0-9]{2}:[0-9]{2})\.mp4$')
), catalogue AS (
  SELECT path, g.camera AS camera, g.date AS date, g.period AS period,
         g.camera || '_' || g.date || '_' || g.period AS video_id, length, length = 0 AS empty
  FROM c
)
SELECT camera || '_data' AS topic, path AS video_path, period, camera, date,
       date || ' ' || split_part(period, '_', 1) AS timestamp, 'ready_for_processing' AS status
FROM catalogue WHERE period IN ('09:00_10:00', '10:00_11:00')
