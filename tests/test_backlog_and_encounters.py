"""Backlogs of raw boxes, the latest summary of each day, and encounters in crowded frames."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from roadwatch.operators import summary
from roadwatch.operators.encounters import person_vehicle_encounters

RUN = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
CLASSES = [(0, "person"), (2, "car")]


def _box(x, track=None, class_id=2.0):
    return [float(x), 10.0, x + 20.0, 30.0, *([] if track is None else [float(track)]), 0.9, class_id]


# Made up: video a has given ids, b has none, and frame 2 of a was delivered with differing boxes.
A, B = "north_gate_N_02-03-2026_09:00_10:00", "cam_02-03-2026_10:00_11:00"
FRAMES = [
    (A, 0, [_box(0, 7), _box(100)]), (A, 1, [_box(30, 7), _box(200, 8, 9.0)]),
    (A, 2, [_box(60, 7)]), (A, 2, [_box(61, 7)]),
    (B, 0, [_box(0), _box(300, class_id=0.0)]), (B, 1, [_box(6), [1.0, 2.0]]), (B, 9, [_box(6)]), (B, 10, []),
]


def test_latest_run_of_each_day(spark):
    rows = [("01-04-2026", "car", 1, 5), ("01-04-2026", "person", 1, 2), ("01-04-2026", "car", 2, 4), ("01-04-2026", "car", 2, 4),
            ("01-04-2026", None, 2, 1), ("02-04-2026", "car", 1, 9)]
    runs = spark.createDataFrame(rows, "date string, class_name string, run int, n int").withColumn("timestamp", F.timestamp_seconds("run")).drop("run")
    got = {(r["date"], r["class_name"], r["n"]) for r in summary.latest_runs(runs).collect()}
    assert got == {("01-04-2026", "car", 4), ("01-04-2026", None, 1), ("02-04-2026", "car", 9)} and summary.latest_runs(runs).count() == 3


def test_encounters_in_a_crowded_frame_equal_comparing_all(spark):
    draw = random.Random(4)
    inf, nan = float("inf"), float("nan")
    rows = [("v", draw.randrange(3), float(draw.randrange(60)), draw.choice(["person", "car", "bus", None]),
             *(lambda x, y: (x, y, x + draw.randrange(0, 150), y + draw.randrange(0, 150)))(float(draw.randrange(-80, 560)), float(draw.randrange(480))))
            for _ in range(700)]
    rows += [("v", 0, 1.0, "person", -inf, 0.0, inf, 480.0), ("v", 0, 2.0, "car", nan, 0.0, 9.0, 9.0), ("v", 0, nan, "car", 0.0, 0.0, 480.0, 480.0)]
    det = spark.createDataFrame(rows + rows[:50], "video_id string, frame_id int, track_id float, class_name string, x_min float, y_min float, x_max float, y_max float")
    want = {}
    usable = [r for r in rows[:700] if r[3]]
    for _, frame, person, kind, *p in usable:
        for _, other, vehicle, vehicle_kind, *v in usable:
            w, h = min(p[2], v[2]) - max(p[0], v[0]), min(p[3], v[3]) - max(p[1], v[1])
            if kind == "person" != vehicle_kind and frame == other and person != vehicle and w > 0 and h > 0:
                areas = (p[2] - p[0]) * (p[3] - p[1]) + (v[2] - v[0]) * (v[3] - v[1])
                want.setdefault((int(person), int(vehicle)), []).append((frame, w * h / (areas - w * h)))
    found = person_vehicle_encounters(det)
    assert {(r["person_track"], r["vehicle_track"]): (r["first_frame"], r["last_frame"], r["frames"], r["max_iou"]) for r in found.collect()} == {
        pair: (min(met)[0], max(met)[0], len({f for f, _ in met}), max(iou for _, iou in met)) for pair, met in want.items()}


def test_every_box_travels_once_to_where_it_is_joined(spark):
    det = spark.range(400).selectExpr(
        "concat('cam', id % 3) AS video_id", "'2026-01-01T12:00:00' AS timestamp", "CAST(id % 9 AS int) AS frame_id",
        *(f"CAST({at} AS float) AS {name}" for name, at in [("x_min", "id"), ("y_min", "id"), ("x_max", "id + 30"), ("y_max", "id + 30")]),
        "CAST(id % 40 AS double) AS track_id", "CAST(0.5 AS float) AS confiance", "IF(id % 2 = 0, 'person', 'car') AS class_name",
        "'cam0' AS camera", "'01-01-2026' AS date", "'09:00_10:00' AS period")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        met = person_vehicle_encounters(det)
        plan = met._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # People, vehicles, then the pairs by frame and by track.
    assert plan.count("Exchange hashpartitioning") == 4
