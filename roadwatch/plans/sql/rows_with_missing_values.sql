-- Rows with a null in any column or a NaN in any float column.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
SELECT * FROM detections
WHERE video_id IS NULL
   OR timestamp IS NULL
   OR frame_id IS NULL
   OR x_min IS NULL OR lower(CAST(x_min AS VARCHAR)) LIKE '%nan'
   OR y_min IS NULL OR lower(CAST(y_min AS VARCHAR)) LIKE '%nan'
   OR x_max IS NULL OR lower(CAST(x_max AS VARCHAR)) LIKE '%nan'
   OR y_max IS NULL OR lower(CAST(y_max AS VARCHAR)) LIKE '%nan'
   OR track_id IS NULL OR lower(CAST(track_id AS VARCHAR)) LIKE '%nan'
   OR confiance IS NULL OR lower(CAST(confiance AS VARCHAR)) LIKE '%nan'
   OR class_name IS NULL
   OR date IS NULL
   OR camera IS NULL
   OR period IS NULL
