"""Incremental maintenance of stored detections and of the traffic summary.

New rows arrive in any order.  Motion depends on every earlier observation of
a track, so a late row changes its successors' deltas, and a video's rows may
lie in several output partitions (date, camera, period).  Each micro-batch
therefore

1. stages its rows by a hash bucket of their video, and notes which videos have
   rows in which partitions (both under the batch's id, so that a replayed batch
   replaces itself instead of being counted twice), then
2. finds every partition that holds a row of the batch's videos, recomputes those
   partitions from all staged rows of the videos in them, and replaces them.

The stream's checkpoint records which batches completed; together with the
idempotent steps above a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import detections as shape
from roadwatch.operators import motion, summary
from roadwatch.schemas import PARTITION_COLUMNS
from roadwatch.sources import detection_store as store
from roadwatch.sources.files import exists

# Staged rows lie in this many folders a batch; a recomputation reads whole folders.
VIDEO_BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("video_id"), F.lit(VIDEO_BUCKETS)).cast("int")


def _append_batch(rows: DataFrame, path: str, *folders: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def _stage(batch: DataFrame, staging: str, batch_id: int) -> None:
    """Store the batch's rows, and the partitions in which each of its videos has rows."""
    rows = batch.withColumns({"video_bucket": _bucket(), "batch_id": F.lit(batch_id).cast("bigint")})
    # Rebalancing gives a small bucket one file and splits a large one.
    _append_batch(rows.hint("rebalance", F.col("video_bucket")), f"{staging}/rows", "video_bucket", "batch_id")
    staged = batch.sparkSession.read.parquet(f"{staging}/rows").where(F.col("batch_id") == batch_id)
    _append_batch(staged.select("video_id", *PARTITION_COLUMNS, "batch_id").distinct(), f"{staging}/videos", "batch_id")


def _matching(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Rows whose columns equal those of some key; nulls are equal."""
    keys = keys.select(*(F.col(c).alias(f"_key_{c}") for c in columns)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in columns]
    return rows.join(keys, same, "left_semi")


def _touched(spark: SparkSession, staging: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The partitions that a staged batch changes, and all staged rows of the videos in them."""
    videos = spark.read.parquet(f"{staging}/videos")
    partitions = _matching(videos, videos.where(F.col("batch_id") == batch_id), "video_id").select(*PARTITION_COLUMNS).distinct()
    needed = _matching(videos, partitions, *PARTITION_COLUMNS).select("video_id").distinct()
    buckets = [r.bucket for r in needed.select(_bucket().alias("bucket")).distinct().collect()]  # at most VIDEO_BUCKETS
    rows = spark.read.parquet(f"{staging}/rows").where(F.col("video_bucket").isin(buckets))
    return partitions, _matching(rows, needed, "video_id").drop("video_bucket", "batch_id")


def _batch_writer(staging: str, rows_of: Callable, result_of: Callable, write: Callable):
    """A ``foreachBatch`` function that stages a batch and replaces the partitions it changes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of(batch)
        if rows.isEmpty():
            return
        _stage(rows, staging, batch_id)
        partitions, touched = _touched(batch.sparkSession, staging, batch_id)
        write(_matching(result_of(touched), partitions, *PARTITION_COLUMNS))

    return handle


def detections_batch_writer(staging: str, output: str):
    """A ``foreachBatch`` function storing detections with motion from frame records."""
    return _batch_writer(
        staging, shape.explode_frame_records, lambda rows: motion.stored_layout(motion.track_motion(rows)),
        lambda result: store.write_detections(result, output))


def summary_batch_writer(staging: str, output: str, periods=None):
    """A ``foreachBatch`` function keeping the traffic summary of all rows current."""
    from roadwatch.schemas import DEFAULT_PERIODS

    return _batch_writer(
        staging, lambda batch: batch, lambda rows: summary.traffic_summary(rows, periods or DEFAULT_PERIODS),
        lambda result: _append_batch(result.repartition(*PARTITION_COLUMNS), output, *PARTITION_COLUMNS))


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_frame_records_to_store(frames: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start storing detections with motion under ``<root>/detections`` as
    frame records stream in.  Returns the running query."""
    return _start(frames, detections_batch_writer(f"{root}/staging", f"{root}/detections"),
                  checkpoint, available_now)


def stream_traffic_summary(det: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                           periods=None):
    """Start keeping ``<root>/summary`` equal to the traffic summary of all
    streamed detection rows.  Returns the running query."""
    return _start(det, summary_batch_writer(f"{root}/staging", f"{root}/summary", periods),
                  checkpoint, available_now)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The maintained summary, in summary column order."""
    from roadwatch.schemas import SUMMARY_KEYS

    path = f"{root}/summary"
    if not exists(spark, path):
        return spark.createDataFrame([], summary_columns_schema())
    cols = [*SUMMARY_KEYS, "vehicle_count", "avg_x_velocity", "avg_y_velocity", "frame_count",
            "density_score", "congestion_score"]
    return store.read_store(spark, path).select(*cols)


def summary_columns_schema():
    from pyspark.sql import types as T

    from roadwatch.schemas import SUMMARY_SCHEMA

    return T.StructType([f for f in SUMMARY_SCHEMA.fields if f.name != "timestamp"])


def read_detections(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally stored detections, in stored column order."""
    return store.read_store(spark, f"{root}/detections").select(*motion.stored_layout_columns())
