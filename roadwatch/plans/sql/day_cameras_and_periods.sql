-- Distinct camera and period values of each day, null included.
SELECT DISTINCT date, 'camera' AS "column", camera AS value FROM detections
UNION
SELECT DISTINCT date, 'period' AS "column", period AS value FROM detections
