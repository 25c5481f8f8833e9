-- Per day, the three camera periods with the most distinct tracks per frame.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH per AS (
  SELECT date, camera, period,
         count(DISTINCT CAST(trunc(track_id) AS BIGINT)) AS vehicle_count,
         count(DISTINCT frame_id) AS frame_count
  FROM detections
  WHERE track_id IS NOT NULL AND NOT lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
  GROUP BY date, camera, period
), r AS (
  SELECT *, CAST(vehicle_count AS DOUBLE) / frame_count AS density_score,
         row_number() OVER (PARTITION BY date ORDER BY CAST(vehicle_count AS DOUBLE) / frame_count DESC NULLS LAST,
                                                       camera NULLS FIRST, period NULLS FIRST) AS rank
  FROM per
)
SELECT date, rank, camera, period, vehicle_count, frame_count, density_score FROM r WHERE rank <= 3
