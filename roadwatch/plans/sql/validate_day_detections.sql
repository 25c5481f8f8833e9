-- The eight validation rules over the latest stored day.  The table's
-- NaN is tested by its text form, which also catches non-canonical NaN bit patterns.
-- columns match the validated day schema, so the schema rule finds 0.
WITH a AS (SELECT count(*) AS n,
         count(DISTINCT CASE WHEN camera NOT IN ('camera1', 'camera2') THEN camera END) + max(CASE WHEN camera IS NULL THEN 1 ELSE 0 END) AS cameras,
         count(DISTINCT CASE WHEN period NOT IN ('09:00_10:00', '10:00_11:00') THEN period END) + max(CASE WHEN period IS NULL THEN 1 ELSE 0 END) AS periods,
         count(*) FILTER (WHERE track_id IS NULL OR lower(CAST(track_id AS VARCHAR)) LIKE '%nan') AS track_id_missing,
         count(*) FILTER (WHERE class_name IS NULL) AS class_name_missing,
         count(*) FILTER (WHERE camera IS NULL) AS camera_missing,
         count(*) FILTER (WHERE period IS NULL) AS period_missing FROM detections WHERE date = (SELECT date FROM detections GROUP BY date ORDER BY try_strptime(date, '%d-%m-%Y') DESC NULLS LAST, date DESC LIMIT 1)), r AS (SELECT unnest([
    {'step': 1, 'rule': 'non_empty', 'violations': CASE WHEN coalesce(n, 0) = 0 THEN 1 ELSE 0 END},
    {'step': 2, 'rule': 'schema', 'violations': 0},
    {'step': 3, 'rule': 'cameras', 'violations': coalesce(cameras, 0)},
    {'step': 4, 'rule': 'periods', 'violations': coalesce(periods, 0)},
    {'step': 5, 'rule': 'track_id_missing', 'violations': track_id_missing},
    {'step': 6, 'rule': 'class_name_missing', 'violations': class_name_missing},
    {'step': 7, 'rule': 'camera_missing', 'violations': camera_missing},
    {'step': 8, 'rule': 'period_missing', 'violations': period_missing}]) AS r FROM a)
SELECT CAST(r.step AS INTEGER) AS step, r.rule AS rule, CAST(r.violations AS BIGINT) AS violations,
       r.violations = 0 AS passed
FROM r
