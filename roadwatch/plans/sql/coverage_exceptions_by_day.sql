-- Per day: expected cameras and periods missing, and present values not allowed.
WITH present AS (
  SELECT DISTINCT date, 'camera' AS "column", camera AS value FROM detections
  UNION
  SELECT DISTINCT date, 'period' AS "column", period AS value FROM detections
), expected AS (
  SELECT d.date, e."column", e.value
  FROM (SELECT DISTINCT date FROM detections) d,
       (VALUES ('camera', 'camera1'), ('camera', 'camera2'), ('period', '09:00_10:00'), ('period', '10:00_11:00')) e("column", value)
)
SELECT date, "column", value, 'missing' AS kind FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.date = e.date AND p."column" = e."column" AND p.value = e.value)
UNION ALL
SELECT date, "column", value, 'unexpected' AS kind FROM present
WHERE value IS NULL
   OR ("column" = 'camera' AND value NOT IN ('camera1', 'camera2'))
   OR ("column" = 'period' AND value NOT IN ('09:00_10:00', '10:00_11:00'))
