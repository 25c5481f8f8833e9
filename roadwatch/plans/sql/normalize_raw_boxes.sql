-- Typed boxes from 6- and 7-wide raw arrays, with class names.
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
WITH b AS (
  SELECT video_id, frame_id, i - 1 AS box_no, boxes[i] AS box
  FROM raw_boxes, range(1, len(boxes) + 1) r(i)
), ok AS (
  SELECT * FROM b WHERE len(box) IN (6, 7)
)
SELECT video_id, frame_id, CAST(box_no AS INTEGER) AS box_no,
       box[1] AS x_min, box[2] AS y_min, box[3] AS x_max, box[4] AS y_max,
       CASE WHEN len(box) = 7 AND box[5] IS NOT NULL AND NOT lower(CAST(box[5] AS VARCHAR)) LIKE '%nan'
            THEN CAST(trunc(box[5]) AS BIGINT) END AS track_id,
       CASE WHEN len(box) = 7 THEN box[6] ELSE box[5] END AS conf,
       CAST(trunc(CASE WHEN len(box) = 7 THEN box[7] ELSE box[6] END) AS INTEGER) AS class_id,
       c.class_name
FROM ok LEFT JOIN classes c
  ON c.class_id = CAST(trunc(CASE WHEN len(box) = 7 THEN box[7] ELSE box[6] END) AS INTEGER)
