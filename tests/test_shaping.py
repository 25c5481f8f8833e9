"""Raw box normalisation and video-id parsing on made-up inputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadwatch.functions.columns import split_video_id, video_id_keys
from roadwatch.operators import detections as shape


def test_box_widths_tracks_and_classes(spark):
    # Made-up detector output: a tracked box, an untracked box, a cut box, a
    # NaN track id and an unknown class id.
    raw = spark.createDataFrame([
        ("v", 0, [[1.0, 2.0, 3.0, 4.0, 7.0, 0.9, 2.0], [5.0, 6.0, 7.0, 8.0, 0.4, 5.0], [1.0, 1.0, 1.0, 1.0, 0.5]]),
        ("v", 1, [[1.0, 2.0, 3.0, 4.0, float("nan"), 0.8, 9.0]]),
        ("v", 2, []),
    ], "video_id string, frame_id int, boxes array<array<float>>")
    classes = spark.createDataFrame([(2, "car"), (5, "bus")], "class_id int, class_name string")
    got = {(r.frame_id, r.box_no): r for r in shape.normalize_raw_boxes(raw, classes).collect()}
    assert set(got) == {(0, 0), (0, 1), (1, 0)}
    assert (got[(0, 0)].track_id, got[(0, 0)].class_name) == (7, "car")
    untracked = got[(0, 1)]
    assert untracked.track_id is None and math.isclose(untracked.conf, 0.4, rel_tol=1e-6) and untracked.class_name == "bus"
    unknown = got[(1, 0)]
    assert unknown.track_id is None and unknown.class_id == 9 and unknown.class_name is None


def test_video_ids_parse_from_the_right(spark):
    ids = ["north_gate_7_02-03-2026_09:00_10:00", "entrée_sud_1_02-03-2026_10:00_11:00",
           "02-03-2026_09:00_10:00", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "video_id string")
    parts = {r.video_id: r for r in df.select("video_id", split_video_id("video_id").alias("p")).select(
        "video_id", "p.*").collect()}
    assert parts[ids[0]].camera == "north_gate_7" and parts[ids[0]].period_end == "10:00"
    assert parts[ids[1]].camera == "entrée_sud_1"
    assert parts[ids[2]].camera is None and parts[ids[2]].date == "02-03-2026"
    assert (parts["x"].camera, parts["x"].date, parts["x"].period_start, parts["x"].period_end) == (None, None, None, "x")
    keys = {r.video_id: r for r in df.select("video_id", *video_id_keys("video_id")).collect()}
    assert keys[ids[0]].period == "09:00_10:00" and keys["x"].period is None
    rebuilt = df.filter(F.size(F.split("video_id", "_")) >= 4).select(
        "video_id", F.concat_ws("_", *[split_video_id("video_id")[k] for k in
                                        ("camera", "date", "period_start", "period_end")]).alias("back"))
    assert all(r.video_id == r.back for r in rebuilt.collect())
