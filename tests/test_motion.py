"""Motion and the traffic summary: golden case, untracked rows, chunked
window against a brute-force computation, and the telescoping law."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadwatch.operators import motion, summary
from roadwatch.schemas import RAW_DETECTIONS_SCHEMA

VID = "camera1_19-05-2025_09:00_10:00"

# Hand-computed case, made up for the test: (frame, track, class, x_min, y_min, x_max, y_max).
GOLDEN = [
    (0, 1, "car", 0, 0, 20, 20), (1, 1, "car", 30, 0, 50, 20), (3, 1, "car", 90, 30, 110, 50),
    (1, 2, "car", 200, 100, 220, 120), (2, 2, "car", 170, 100, 190, 120),
    (0, 3, "bus", 300, 300, 360, 340), (1, 3, "bus", 300, 330, 360, 370),
    (0, 4, "truck", 400, 0, 440, 40), (1, 4, "truck", 340, 0, 380, 40),
    (4, None, "car", 10, 10, 30, 30), (5, float("nan"), "car", 310, 10, 330, 30),
]
GOLDEN_DELTAS = {
    (1, 0): (0, 0), (1, 1): (30, 0), (1, 3): (60, 30), (2, 1): (0, 0), (2, 2): (-30, 0),
    (3, 0): (0, 0), (3, 1): (0, 30), (4, 0): (0, 0), (4, 1): (-60, 0),
}


def _rows(spec, vid=VID, date="19-05-2025", camera="camera1", period="09:00_10:00"):
    out = []
    for f, t, c, x0, y0, x1, y1 in spec:
        out.append((vid, "2025-05-19T09:00:00.000000", f, float(x0), float(y0), float(x1), float(y1),
                    None if t is None else float(t), 0.9, c, date, camera, period))
    return out


def test_golden_deltas(spark):
    det = spark.createDataFrame(_rows(GOLDEN), RAW_DETECTIONS_SCHEMA)
    got = {(r.track_id, r.frame_id): (r.x_delta, r.y_delta) for r in motion.track_motion(det).collect()}
    assert got == {k: (float(a), float(b)) for k, (a, b) in GOLDEN_DELTAS.items()}


def test_golden_summary(spark):
    det = spark.createDataFrame(_rows(GOLDEN), RAW_DETECTIONS_SCHEMA)
    got = {r.class_name: r for r in summary.traffic_summary(det).collect()}
    assert set(got) == {"bus", "car", "truck"}
    assert (got["bus"].vehicle_count, got["bus"].frame_count) == (1, 2)
    assert (got["bus"].avg_x_velocity, got["bus"].avg_y_velocity) == (0.0, 0.5)
    assert got["bus"].density_score == 0.5 and got["bus"].congestion_score is None
    car = got["car"]
    assert (car.vehicle_count, car.frame_count) == (2, 4)
    assert math.isclose(car.avg_x_velocity, 0.4) and math.isclose(car.avg_y_velocity, 0.2)
    assert car.density_score == 0.5 and math.isclose(car.congestion_score, 5.0)
    truck = got["truck"]
    assert (truck.avg_x_velocity, truck.avg_y_velocity, truck.congestion_score) == (-1.0, 0.0, -1.0)


def test_untracked_rows_never_form_a_track(spark):
    # If the two untracked car rows counted as one track, the car group would
    # show 3 vehicles over 6 frames and congestion 1.75.
    det = spark.createDataFrame(_rows(GOLDEN), RAW_DETECTIONS_SCHEMA)
    car = [r for r in summary.traffic_summary(det).collect() if r.class_name == "car"][0]
    assert (car.vehicle_count, car.frame_count) == (2, 4)
    assert motion.track_motion(det).filter(F.col("track_id").isNull()).count() == 0


def test_other_periods_are_dropped(spark):
    rows = _rows(GOLDEN) + _rows([(0, 9, "car", 0, 0, 10, 10)], vid="camera1_19-05-2025_11:00_12:00",
                                 period="11:00_12:00")
    det = spark.createDataFrame(rows, RAW_DETECTIONS_SCHEMA)
    assert {r.period for r in summary.traffic_summary(det).collect()} == {"09:00_10:00"}


def _random_rows(seed: int, n: int = 400):
    """Made-up random dirty rows: frame gaps, repeats, second boxes, NaN confidence,
    null classes, a track spread over many frames, untracked rows."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        vid = rnd.choice(["camA_01-01-2026_09:00_10:00", "cam_B_x_01-01-2026_10:00_11:00"])
        track = rnd.choice([1.0, 2.0, 3.0, None, float("nan")])
        frame = rnd.randrange(0, 60)
        x0 = rnd.randrange(0, 400) / 4
        y0 = rnd.randrange(0, 400) / 8
        conf = rnd.choice([0.5, 0.75, float("nan")])
        cls = rnd.choice(["car", "bus", None])
        row = (vid, "t", frame, x0, y0, x0 + 10.5, y0 + 7.25, track, conf, cls, "01-01-2026", "c", "p")
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return rows


def _brute_motion(rows):
    df = pd.DataFrame(rows, columns=RAW_DETECTIONS_SCHEMA.fieldNames())
    df = df[df.track_id.notna()].copy()
    df["track_id"] = df.track_id.astype("int64")
    out = {}
    for (vid, tid), g in df.groupby(["video_id", "track_id"]):
        keyed = sorted(
            g.itertuples(index=False),
            key=lambda r: (r.frame_id, r.x_min, r.y_min, r.x_max, r.y_max,
                           (1, 0.0) if math.isnan(r.confiance) else (0, r.confiance),
                           (0, "") if r.class_name is None else (1, r.class_name)),
        )
        prev = None
        for r in keyed:
            cx, cy = (r.x_min + r.x_max) / 2, (r.y_min + r.y_max) / 2
            d = (0.0, 0.0) if prev is None else (cx - prev[0], cy - prev[1])
            k = (vid, tid, r.frame_id, r.x_min, r.y_min, r.x_max, r.y_max)
            out.setdefault(k, []).append(d)
            prev = (cx, cy)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("chunk", [1, 3, 7, 2048])
def test_chunked_window_matches_brute_force(spark, chunk):
    rows = _random_rows(seed=chunk)
    det = spark.createDataFrame(rows, RAW_DETECTIONS_SCHEMA)
    got = {}
    for r in motion.track_motion(det, frame_chunk=chunk).collect():
        k = (r.video_id, r.track_id, r.frame_id, r.x_min, r.y_min, r.x_max, r.y_max)
        got.setdefault(k, []).append((r.x_delta, r.y_delta))
        assert r.x_velocity == r.x_delta / 30.0
    assert {k: sorted(v) for k, v in got.items()} == _brute_motion(rows)


def test_deltas_telescope(spark, sf0001):
    from roadwatch.plans import jobs

    m = jobs.track_motion(spark, sf0001).withColumn("cx", (F.col("x_min").cast("double") + F.col("x_max")) / 2)
    from pyspark.sql import Window

    w = Window.partitionBy("video_id", "track_id").orderBy(*motion.TRACK_ORDER)
    ends = m.withColumn("rn", F.row_number().over(w)).withColumn(
        "rd", F.row_number().over(Window.partitionBy("video_id", "track_id").orderBy(
            *[F.col(c).desc_nulls_last() for c in motion.TRACK_ORDER])))
    per = ends.groupBy("video_id", "track_id").agg(
        F.sum("x_delta").alias("s"),
        F.max(F.when(F.col("rd") == 1, F.col("cx"))).alias("last"),
        F.max(F.when(F.col("rn") == 1, F.col("cx"))).alias("first"),
    )
    bad = per.filter(F.abs(F.col("s") - (F.col("last") - F.col("first"))) > 1e-6).count()
    assert bad == 0


@pytest.mark.parametrize("chunk", [1, 4])
def test_track_profiles_do_not_depend_on_chunk(spark, chunk):
    from tests.compare import spark_rows

    det = spark.createDataFrame(_random_rows(seed=11 + chunk), RAW_DETECTIONS_SCHEMA)
    a = motion.track_profiles(det, frame_chunk=chunk)
    b = motion.track_profiles(det, frame_chunk=1 << 20)
    assert spark_rows(a) == spark_rows(b)
    missed = {(r.video_id, r.track_id): r.missed_frames for r in a.collect()}
    pdf = pd.DataFrame(_random_rows(seed=11 + chunk), columns=RAW_DETECTIONS_SCHEMA.fieldNames())
    pdf = pdf[pdf.track_id.notna()]
    for (vid, tid), g in pdf.groupby(["video_id", "track_id"]):
        span = g.frame_id.max() - g.frame_id.min() + 1
        assert missed[(vid, int(tid))] == span - g.frame_id.nunique()


def test_copies_are_collapsed_without_changing_results(spark):
    from tests.compare import spark_rows

    # Made-up rows: one box repeated 3,000 times among ordinary rows.
    rows = _rows(GOLDEN) + _rows([(1, 1, "car", 30, 0, 50, 20)]) * 3000
    det = spark.createDataFrame(rows, RAW_DETECTIONS_SCHEMA)
    plain = summary.summarize_motion(motion.track_motion(summary.filter_periods(det)))
    assert spark_rows(summary.traffic_summary(det)) == spark_rows(plain)
    prof = {r.track_id: r for r in motion.track_profiles(det).collect()}
    assert prof[1].observations == 3003 and prof[1].x_shift == 90.0
    weighted = motion.with_motion(shape_tracked(det), weighted=True)
    assert weighted.filter(F.col("track_id") == 1).count() == 3
    assert weighted.agg(F.sum("weight")).first()[0] == det.filter(F.col("track_id").isNotNull() & ~F.isnan("track_id")).count()


def shape_tracked(det):
    from roadwatch.operators.detections import tracked_detections

    return tracked_detections(det)


def test_summary_spreads_rows_over_tasks_by_their_number(spark, monkeypatch):
    det = spark.range(400).selectExpr(
        "'cam0_01-01-2026_09:00_10:00' AS video_id", "'2026-01-01T12:00:00' AS timestamp", "CAST(id % 9 AS int) AS frame_id",
        *(f"CAST({at} AS float) AS {name}" for name, at in [("x_min", "id"), ("y_min", "id"), ("x_max", "id + 30"), ("y_max", "id + 30")]),
        "CAST(id % 40 AS double) AS track_id", "CAST(0.5 AS float) AS confiance", "IF(id % 2 = 0, 'person', 'car') AS class_name",
        "'cam0' AS camera", "'01-01-2026' AS date", "'09:00_10:00' AS period")
    monkeypatch.setattr(motion, "ROWS_PER_TASK", 30)
    assert motion.task_count(det) == 14
    plan = summary.traffic_summary(det, ["09:00_10:00"])._jdf.queryExecution().executedPlan().toString()
    assert ", 14), REPARTITION_BY_NUM" in plan
