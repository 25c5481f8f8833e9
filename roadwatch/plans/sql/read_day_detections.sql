-- The rows of the latest stored day.
SELECT * FROM detections WHERE date = (SELECT date FROM detections GROUP BY date ORDER BY try_strptime(date, '%d-%m-%Y') DESC NULLS LAST, date DESC LIMIT 1)
