-- One record per (video, frame) with all its rows' boxes, sorted by their fields.
SELECT video_id, frame_id, min(timestamp) AS timestamp,
       list({'x_min': x_min, 'y_min': y_min, 'x_max': x_max, 'y_max': y_max,
             'track_id': track_id, 'conf': confiance, 'class_name': class_name}
            ORDER BY x_min NULLS FIRST, y_min NULLS FIRST, x_max NULLS FIRST, y_max NULLS FIRST,
                     track_id NULLS FIRST, confiance NULLS FIRST, class_name NULLS FIRST) AS detections
FROM detections
GROUP BY video_id, frame_id
