-- Each class's share of a day's rows, null classes excluded.
WITH c AS (SELECT date, class_name, count(*) AS rows FROM detections WHERE class_name IS NOT NULL GROUP BY date, class_name)
SELECT date, class_name, rows, rows / sum(rows) OVER (PARTITION BY date) AS proportion FROM c
