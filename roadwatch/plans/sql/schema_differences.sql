-- Positions where the table's columns (without date) differ from the
-- validated day schema with motion columns, by name and SQL type.
WITH actual AS (
  SELECT row_number() OVER (ORDER BY ordinal_position) AS position,
         column_name || ' ' || CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                              WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double'
                                              WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS txt
  FROM information_schema.columns
  WHERE table_name = 'detections' AND column_name <> 'date'
), expected AS (
  SELECT * FROM (VALUES (1, 'video_id string'), (2, 'timestamp string'), (3, 'frame_id int'),
    (4, 'x_min float'), (5, 'y_min float'), (6, 'x_max float'), (7, 'y_max float'),
    (8, 'track_id float'), (9, 'confiance float'), (10, 'class_name string'),
    (11, 'x_delta double'), (12, 'y_delta double'), (13, 'x_velocity double'), (14, 'y_velocity double'),
    (15, 'camera string'), (16, 'period string')) v(position, txt)
)
SELECT CAST(coalesce(e.position, a.position) AS INTEGER) AS position, e.txt AS expected, a.txt AS actual
FROM expected e FULL OUTER JOIN actual a ON a.position = e.position
WHERE e.txt IS DISTINCT FROM a.txt
