"""Jobs whose results are approximate, stamped with a run time, or written."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadwatch.operators import motion, summary
from roadwatch.plans import jobs
from tests.compare import spark_rows


def test_approximate_vehicle_counts_within_five_percent(spark, sf001):
    approx = {tuple(r[:4]): (r.approx_vehicle_count, r.rows) for r in jobs.approx_vehicle_counts(spark, sf001).collect()}
    det = spark.read.parquet(f"{sf001}/detections.parquet")
    exact = summary.summarize_motion(motion.track_motion(summary.filter_periods(det))).collect()
    counts = summary.filter_periods(det).filter(F.col("track_id").isNotNull() & ~F.isnan("track_id")).groupBy(
        "date", "camera", "period", "class_name").count().collect()
    n = {tuple(r[:4]): r["count"] for r in counts}
    assert set(approx) == {tuple(r[:4]) for r in exact}
    for r in exact:
        a, rows = approx[tuple(r[:4])]
        assert abs(a - r.vehicle_count) <= 0.05 * r.vehicle_count
        assert rows == n[tuple(r[:4])]


def test_velocity_quantiles_rank_bound(spark, sf001):
    det = spark.read.parquet(f"{sf001}/detections.parquet")
    m = motion.track_motion(summary.filter_periods(det))
    keys = ["date", "camera", "period", "class_name"]
    q = jobs.velocity_quantiles(spark, sf001)
    w = Window.partitionBy(*keys).orderBy("x_velocity")
    ranked = m.select(*keys, "x_velocity", F.rank().over(w).alias("lo"), F.count("*").over(Window.partitionBy(*keys)).alias("n"))
    ranked = ranked.groupBy(*keys, "x_velocity", "n").agg(F.min("lo").alias("lo"), F.count("*").alias("c"))
    for col, p in (("median_x_velocity", 0.5), ("p90_x_velocity", 0.9)):
        j = q.join(ranked, [q[k].eqNullSafe(ranked[k]) for k in keys] + [q[col] == ranked["x_velocity"]], "left")
        bad = j.filter(
            F.col("lo").isNull()
            | ((F.col("lo") - 1) > p * F.col("n") + 0.01 * F.col("n"))
            | ((F.col("lo") + F.col("c") - 1) < p * F.col("n") - 0.01 * F.col("n"))
        ).count()
        assert bad == 0, col


def test_frame_records_from_raw_boxes(spark, sf001):
    t = "2026-05-02T08:30:00.000000"
    recs = jobs.raw_boxes_to_frame_records(spark, sf001, run_ts=t)
    boxes = jobs.normalize_raw_boxes(spark, sf001)
    assert {r.timestamp for r in recs.select("timestamp").distinct().collect()} == {t}
    exploded = recs.select("video_id", "frame_id", F.explode("detections").alias("d")).select(
        "video_id", "frame_id", "d.x_min", "d.y_min", "d.x_max", "d.y_max", "d.conf", "d.class_name")
    raw = spark.read.parquet(f"{sf001}/raw_boxes.parquet").dropDuplicates()
    from roadwatch.operators.detections import normalize_raw_boxes

    expected = normalize_raw_boxes(raw, spark.read.parquet(f"{sf001}/classes.parquet")).select(
        "video_id", "frame_id", "x_min", "y_min", "x_max", "y_max", "conf", "class_name")
    assert spark_rows(exploded) == spark_rows(expected)
    assert recs.count() == boxes.select("video_id", "frame_id").distinct().count()


def test_pending_snapshot_is_written(spark, sf001, scratch):
    pending = jobs.pending_videos(spark, sf001, run_day="2026-05-02", snapshot_root=scratch)
    snap = spark.read.parquet(f"{scratch}/2026-05-02/kafka_metadata")
    assert spark_rows(snap) == spark_rows(pending)


def test_video_stats_count_decoded_frames_and_rows(spark):
    from roadwatch.operators.summary import video_stats

    # Made-up decoded frames and stored rows for two videos, one without rows.
    frames = spark.createDataFrame([("a", 0), ("a", 1), ("a", 2), ("b", 0)], "video_id string, frame_id int")
    det = spark.createDataFrame([("a", 0), ("a", 0), ("a", 2)], "video_id string, frame_id int")
    got = {r.video_id: (r.frames, r.rows) for r in video_stats(frames, det).collect()}
    assert got == {"a": (3, 3), "b": (1, 0)}
