"""Frame-ordered positions, previews and the partitioned detection store."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import motion, previews
from roadwatch.plans import jobs
from tests.compare import spark_rows


@pytest.mark.parametrize("chunk", [1, 5, 64])
def test_positions_do_not_depend_on_chunk(spark, sf0001, chunk):
    det = spark.read.parquet(f"{sf0001}/detections.parquet")
    a = spark_rows(previews.frame_ordered_detections(det, frame_chunk=chunk))
    b = spark_rows(previews.frame_ordered_detections(det, frame_chunk=1 << 30))
    assert a == b


def test_positions_are_dense_per_video(spark, sf0001):
    df = jobs.frame_ordered_detections(spark, sf0001)
    per = df.groupBy("video_id").agg(F.count("*").alias("n"), F.min("position").alias("lo"),
                                     F.max("position").alias("hi"), F.count_distinct("position").alias("d"))
    assert per.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_previews_are_prefixes_of_the_numbering(spark, sf0001):
    full = jobs.frame_ordered_detections(spark, sf0001)
    first = jobs.first_detections_per_video(spark, sf0001)
    assert spark_rows(first) == spark_rows(full.filter(F.col("position") <= 50))


def _store_rows(spark, sf0001):
    return motion.stored_layout(motion.track_motion(spark.read.parquet(f"{sf0001}/detections.parquet")))


@pytest.mark.parametrize("seed", [None, 7])
def test_frame_layout_is_frame_ordered_and_repeatable(spark, sf0001, seed):
    rows = _store_rows(spark, sf0001).repartition(3, "date", "camera", "period")
    laid = previews.order_by_frame(rows, seed).select(
        F.spark_partition_id().alias("p"), "date", "camera", "period", "frame_id", "track_id")
    first = [tuple(r) for r in laid.collect()]
    again = [tuple(r) for r in previews.order_by_frame(rows, seed).select(
        F.spark_partition_id().alias("p"), "date", "camera", "period", "frame_id", "track_id").collect()]
    assert first == again
    for p in {r[0] for r in first}:
        keys = [r[1:5] for r in first if r[0] == p]
        assert keys == sorted(keys)
