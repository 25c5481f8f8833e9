-- Expected (camera, day, period) slots of the reporting window with no video.
WITH cams AS (
  SELECT DISTINCT regexp_extract(path, '^file:/videos/cameras/([^/]+)/.+', 1) AS camera
  FROM video_files WHERE regexp_full_match(path, '^file:/videos/cameras/([^/]+)/.+')
), days AS (
  SELECT strftime(d, '%d-%m-%Y') AS date FROM range(DATE '2026-03-02', DATE '2026-05-01' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
), slots AS (
  SELECT camera, date, period FROM cams, days, (VALUES ('09:00_10:00'), ('10:00_11:00')) p(period)
), present AS (
  SELECT DISTINCT
         regexp_extract(path, '^file:/videos/cameras/([^/]+)/Video_([0-9]{2}-[0-9]{2}-[0-9]{4})/vid_([0-9]{2}:[0-9]{2}_[0-9]{2}:[0-9]{2})\.mp4$', 1) AS camera,
         regexp_extract(path, '^file:/videos/cameras/([^/]+)/Video_([0-9]{2}-[0-9]{2}-[0-9]{4})/vid_([0-9]{2}:[0-9]{2}_[0-9]{2}:[0-9]{2})\.mp4$', 2) AS date,
         regexp_extract(path, '^file:/videos/cameras/([^/]+)/Video_([0-9]{2}-[0-9]{2}-[0-9]{4})/vid_([0-9]{2}:[0-9]{2}_[0-9]{2}:[0-9]{2})\.mp4$', 3) AS period
  FROM video_files
  WHERE regexp_full_match(path, '^file:/videos/cameras/([^/]+)/Video_([0-9]{2}-[0-9]{2}-[0-9]{4})/vid_([0-9]{2}:[0-9]{2}_[0-9]{2}:[0-9]{2})\.mp4$')
), folders AS (
  SELECT DISTINCT regexp_extract(path, '^file:/videos/cameras/([^/]+)/Video_([^/]*)/.*', 1) AS camera,
                  regexp_extract(path, '^file:/videos/cameras/([^/]+)/Video_([^/]*)/.*', 2) AS date
  FROM video_files WHERE regexp_full_match(path, '^file:/videos/cameras/([^/]+)/Video_([^/]*)/.*')
)
SELECT s.camera, s.date, s.period,
       CASE WHEN f.camera IS NULL THEN 'no_folder' ELSE 'no_file' END AS reason
FROM slots s
LEFT JOIN folders f ON f.camera = s.camera AND f.date = s.date
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.camera = s.camera AND p.date = s.date AND p.period = s.period)
