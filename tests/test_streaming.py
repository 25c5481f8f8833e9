"""Streams: late and out-of-order arrival, restarts, no repeats."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from roadwatch.operators import summary
from roadwatch.plans import jobs
from roadwatch.sources.files import stream_parquet
from roadwatch.streaming import incremental as inc
from tests.compare import spark_rows


def _split(src: str, dest: str, parts: int, order):
    """Split a table into ``parts`` files, dealing rows round-robin by a
    stride so that later frames of a track can arrive before earlier ones;
    the files are named in the given bucket order."""
    t = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    n = t.num_rows
    idx = list(range(n))
    buckets = [[] for _ in range(parts)]
    for i in idx:
        buckets[(i * 7919) % parts].append(i)
    paths = []
    for k in order:
        p = f"{dest}/part-{len(paths):03d}.parquet"
        pq.write_table(t.take(buckets[k]), p)
        paths.append(p)
    return paths


def _feed(src, dest, upto):
    """Copy the first ``upto`` split files into the stream's input folder."""
    os.makedirs(dest, exist_ok=True)
    for p in sorted(os.listdir(src))[:upto]:
        if not os.path.exists(f"{dest}/{p}"):
            with open(f"{src}/{p}", "rb") as a, open(f"{dest}/{p}", "wb") as b:
                b.write(a.read())


def test_summary_stream_equals_batch_after_restarts(spark, sf001, scratch):
    staged = f"{scratch}/split"
    _split(f"{sf001}/detections.parquet", staged, 5, [3, 0, 4, 1, 2])
    src = f"{scratch}/incoming"
    root, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{sf001}/detections.parquet").schema
    for upto in (2, 3, 5):  # three runs; each restart resumes from the checkpoint
        _feed(staged, src, upto)
        det = stream_parquet(spark, src, schema=schema, max_files_per_trigger=1)
        inc.stream_traffic_summary(det, root, ckpt).awaitTermination()
    got = inc.read_summary(spark, root)
    expected = summary.traffic_summary(spark.read.parquet(f"{sf001}/detections.parquet"))
    assert spark_rows(got) == spark_rows(expected)
    # A run with nothing new changes nothing.
    det = stream_parquet(spark, src, schema=schema)
    inc.stream_traffic_summary(det, root, ckpt).awaitTermination()
    assert spark_rows(inc.read_summary(spark, root)) == spark_rows(expected)


def test_detection_stream_equals_batch(spark, sf001, scratch):
    staged = f"{scratch}/split"
    _split(f"{sf001}/frame_records.parquet", staged, 4, [2, 3, 0, 1])
    src, root, ckpt = f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{sf001}/frame_records.parquet").schema
    for upto in (1, 4):
        _feed(staged, src, upto)
        frames = stream_parquet(spark, src, schema=schema, max_files_per_trigger=2)
        inc.stream_frame_records_to_store(frames, root, ckpt).awaitTermination()
    got = inc.read_detections(spark, root)
    expected = jobs.build_day_detections(spark, sf001, store_root=f"{scratch}/batch")
    assert spark_rows(got) == spark_rows(expected)


def test_recompute_reads_only_buckets_of_touched_videos(spark, sf0001, scratch):
    det = spark.read.parquet(f"{sf0001}/detections.parquet")
    vid = det.select("video_id").first().video_id
    inc._stage(det.filter(F.col("video_id") != vid), f"{scratch}/staging", 0)
    inc._stage(det.filter(F.col("video_id") == vid), f"{scratch}/staging", 1)
    partitions, touched = inc._touched(spark, f"{scratch}/staging", 1)
    assert partitions.count() == 1
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*video_bucket", plan)
    assert touched.count() == det.filter(F.col("video_id") == vid).count()


def test_summary_stream_follows_tracks_across_periods(spark, scratch):
    # Rows made up for the test: one video's tracks carry two periods and two cameras,
    # and another video shares a period with it.
    rows = [
        (vid, "t", frame, float(frame * step), 0.0, float(frame * step + 10), 10.0, float(track), 0.5, "car",
         "camera1" if frame % 3 else "camera2", "02-03-2026", "09:00_10:00" if frame % 2 else "10:00_11:00")
        for vid, step in (("a", 3), ("b", 5)) for track in (1, 2) for frame in range(12) if vid == "a" or frame % 2
    ]
    det = spark.createDataFrame(
        rows, "video_id string, timestamp string, frame_id int, x_min float, y_min float, x_max float, y_max float, "
        "track_id float, confiance float, class_name string, camera string, date string, period string").coalesce(1)
    src = f"{scratch}/incoming"
    for vid, period in (("b", "09:00_10:00"), ("a", "10:00_11:00"), ("a", "09:00_10:00")):
        det.where((F.col("video_id") == vid) & (F.col("period") == period)).write.mode("append").parquet(src)
        stream = stream_parquet(spark, src, schema=det.schema)
        inc.stream_traffic_summary(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert spark_rows(inc.read_summary(spark, f"{scratch}/out")) == spark_rows(summary.traffic_summary(det))
