"""Frame-ordered numbering and previews of each video's tracked detections.

Order within a video: frame, then track id and the box fields ascending
(nulls first, NaN above numbers).  The top-n previews filter on a
``row_number`` so Spark limits each group before the shuffle
(``WindowGroupLimit``); the full numbering counts rows per frame first, so a
video with very many rows is numbered by as many tasks as it has frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.detections import tracked_detections

FRAME_ORDER = ["frame_id", "track_id", "x_min", "y_min", "x_max", "y_max", "confiance", "class_name"]
PREVIEW_COLUMNS = ["video_id", "position", "frame_id", "track_id", "class_name"]

# Frames per numbering partition; 1 keys the numbering on (video, frame).
DEFAULT_FRAME_CHUNK = 1


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def frame_ordered_positions(tracked: DataFrame, frame_chunk: int = DEFAULT_FRAME_CHUNK) -> DataFrame:
    """Number rows of each video 1, 2, ... in frame order.

    Output: the order columns and ``video_id`` with ``position``.  Rows are
    counted per (video, frame chunk) with map-side partial counts; a running
    sum over that table (one row per frame of a video at most) gives each
    chunk's offset.  Inside a chunk, rows equal in every order key are
    collapsed into one weighted row first (a hash aggregation within the
    window's partitions), numbered by a running sum of weights, and expanded
    back into consecutive positions, so a huge group of copies is never sorted.
    """
    keys = ["video_id", "_chunk"]
    base = tracked.withColumn("_chunk", F.floor(F.col("frame_id") / F.lit(frame_chunk)))
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("video_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    tied = base.repartition(*keys).groupBy(*keys, *FRAME_ORDER).agg(F.count(F.lit(1)).alias("_w"))
    running = Window.partitionBy(*keys).orderBy(*_asc(FRAME_ORDER)).rowsBetween(Window.unboundedPreceding, 0)
    numbered = tied.withColumn("_end", F.sum("_w").over(running))
    first = F.col("_offset") + F.col("_end") - F.col("_w") + 1
    return (
        numbered.join(offsets, keys, "inner")
        .select("video_id", *FRAME_ORDER, first.alias("_first"), "_w")
        .select("video_id", *FRAME_ORDER,
                F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_w") - 1)).alias("position"))
        .withColumn("position", F.col("position").cast("bigint"))
    )


def frame_ordered_detections(det: DataFrame, frame_chunk: int = DEFAULT_FRAME_CHUNK) -> DataFrame:
    """Each video's tracked detections numbered in frame order."""
    return frame_ordered_positions(tracked_detections(det), frame_chunk).select(*PREVIEW_COLUMNS)


def _top(tracked: DataFrame, order, n: int) -> DataFrame:
    w = Window.partitionBy("video_id").orderBy(*order)
    return (
        tracked.withColumn("position", F.row_number().over(w).cast("bigint"))
        .filter(F.col("position") <= n)
        .select(*PREVIEW_COLUMNS)
    )


def first_detections(det: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` tracked detections of every video in frame order."""
    return _top(tracked_detections(det), _asc(FRAME_ORDER), n)


def frame_detections(det: DataFrame, frame_id: int = 0, n: int = 10) -> DataFrame:
    """Up to ``n`` tracked detections of one frame of every video."""
    t = tracked_detections(det).filter(F.col("frame_id") == F.lit(frame_id))
    return _top(t, _asc(FRAME_ORDER[1:]), n)


def last_detections(det: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tracked detections with the highest frame numbers of every video."""
    order = [F.col("frame_id").desc_nulls_last(), *_asc(FRAME_ORDER[1:])]
    return _top(tracked_detections(det), order, n)


def order_by_frame(det: DataFrame, seed: int | None = None) -> DataFrame:
    """Lay rows out as stored: by video partition, then frame order within it.

    Inside a frame rows follow track and box order; with ``seed`` they are
    shuffled instead by a seeded hash of those fields, which is repeatable
    (a recomputed task lays rows out the same way).
    """
    keys = ["date", "camera", "period", "frame_id"]
    if seed is None:
        return det.sortWithinPartitions(*_asc(["date", "camera", "period", *FRAME_ORDER]))
    shuffle = F.xxhash64(F.lit(seed), *[F.col(c) for c in FRAME_ORDER[1:]])
    return det.sortWithinPartitions(*_asc(keys), shuffle, *_asc(FRAME_ORDER[1:]))
