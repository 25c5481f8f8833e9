-- Rows and tracked rows per stored day.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan') AS tracked_rows
FROM detections GROUP BY date
