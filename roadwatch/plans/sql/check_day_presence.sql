-- Presence of the latest stored day: rows, values present, expected values missing.
WITH a AS (SELECT count(*) AS rows, list_sort(list(DISTINCT camera) FILTER (WHERE camera IS NOT NULL)) AS cameras, list_sort(list(DISTINCT period) FILTER (WHERE period IS NOT NULL)) AS periods FROM detections WHERE date = (SELECT date FROM detections GROUP BY date ORDER BY try_strptime(date, '%d-%m-%Y') DESC NULLS LAST, date DESC LIMIT 1)), m AS (
  SELECT *, list_sort(list_filter(['camera1', 'camera2'], lambda x: NOT list_contains(cameras, x))) AS missing_cameras,
       list_sort(list_filter(['09:00_10:00', '10:00_11:00'], lambda x: NOT list_contains(periods, x))) AS missing_periods FROM a
)
SELECT CASE WHEN len(missing_cameras) > 0 OR len(missing_periods) > 0 THEN 'partial' ELSE 'success' END AS status,
       rows, cameras, periods, missing_cameras, missing_periods
FROM m
