"""Per-track motion: centre displacement since the previous observation.

A track is ``(video_id, track_id)``; ids restart in every video.  Rows of a
track are ordered by frame, then by the box fields, so exact repeats sit next
to each other and give a zero step.

Scale: the window is partitioned by ``(video, track, frame chunk)`` instead of
by track alone, so that a track observed over a very long time is spread over
many tasks.  The first row of each chunk takes its predecessor from a small
table holding the last row of every chunk, which is built with map-side
partial aggregation and joined back on the window's own partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import DEFAULT_VELOCITY_DIVISOR, box_centre, velocity
from roadwatch.operators.detections import tracked_detections
from roadwatch.schemas import MOTION_COLUMNS, STORED_DETECTIONS_SCHEMA

# Order of observations within a track, after frame_id.
TIE_ORDER = ["x_min", "y_min", "x_max", "y_max", "confiance", "class_name"]
TRACK_ORDER = ["frame_id", *TIE_ORDER]
# The inference time breaks the remaining ties, so that only exact copies are
# interchangeable and a recomputed task (after a lost executor) gives the same rows.
WINDOW_ORDER = [*TRACK_ORDER, "timestamp"]

# Frames per window chunk.
DEFAULT_FRAME_CHUNK = 2048

# Rows that one task sorts, where the number of tasks follows from the rows.
ROWS_PER_TASK = 250_000

_TRACK = ["video_id", "track_id"]


def _step(cur, prev):
    return F.when(prev.isNotNull(), cur - prev).otherwise(F.lit(0.0))


def task_count(rows: DataFrame) -> int:
    """Tasks for the window over ``rows``, so that each sorts about ``ROWS_PER_TASK``.

    Detections take little room on disk and much in memory, where partitions sized by
    their shuffled bytes would hold millions of rows.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def with_motion(tracked: DataFrame, divisor: float = DEFAULT_VELOCITY_DIVISOR,
                frame_chunk: int = DEFAULT_FRAME_CHUNK, frame_flag: bool = False,
                weighted: bool = False, tasks: int | None = None) -> DataFrame:
    """Add ``x_delta, y_delta, x_velocity, y_velocity`` to tracked rows.

    ``tracked`` must already hold only tracked rows with a bigint track id.
    The first row of a track has a zero delta; frame gaps are ignored.  With
    ``frame_flag`` a boolean ``new_frame`` marks the first row of each frame of
    a track, so distinct frames can be summed without a distinct aggregation.

    With ``weighted`` exact copies (rows equal in every column) are collapsed
    into one row with a count ``weight`` before the window sorts anything:
    the collapse is a hash aggregation inside the window's own partitions, so
    a huge group of copies never reaches a sort.  A group's first copy carries
    the step and the others would carry 0, so sums over the weighted rows and
    ``sum(weight)`` as the row count equal those over the original rows.  ``tasks``
    then sets over how many tasks the rows are spread; see :func:`task_count`.
    """
    cols = tracked.columns
    base = (
        tracked.withColumn("_cx", box_centre("x_min", "x_max"))
        .withColumn("_cy", box_centre("y_min", "y_max"))
        .withColumn("_chunk", F.floor(F.col("frame_id") / F.lit(frame_chunk)))
    )
    keys = [*_TRACK, "_chunk"]
    rows = base
    if weighted:
        rows = (
            (base.repartition(tasks, *keys) if tasks else base.repartition(*keys))
            .groupBy(*base.columns)
            .agg(F.count(F.lit(1)).alias("weight"))
        )

    # Last observation of every chunk, then the previous chunk's last one.
    # The centre of the last row in track order is fixed by the largest
    # (frame, corners) prefix, so confidence and class need not be compared.
    # Finding it sorts the rows, so they are spread like those of the window.
    last = (base.repartition(tasks, *keys) if tasks else base).groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in TRACK_ORDER[:5]], "_cx", "_cy")).alias("_last")
    )
    by_chunk = Window.partitionBy(*_TRACK).orderBy("_chunk")
    carry = last.select(
        *keys,
        F.lag(F.col("_last._cx")).over(by_chunk).alias("_bcx"),
        F.lag(F.col("_last._cy")).over(by_chunk).alias("_bcy"),
        F.lag(F.lit(True)).over(by_chunk).alias("_has_prev"),
    ).filter(F.col("_has_prev"))

    order = [c for c in WINDOW_ORDER if c in base.columns]
    within = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    stepped = (
        rows.withColumn("_pcx", F.lag("_cx").over(within))
        .withColumn("_pcy", F.lag("_cy").over(within))
        .withColumn("_pframe", F.lag("frame_id").over(within))
        .withColumn("_first", F.row_number().over(within) == 1)
        .join(carry, keys, "left")
    )
    first_in_chunk = F.col("_first")
    x_delta = F.when(first_in_chunk, _step(F.col("_cx"), F.col("_bcx"))).otherwise(
        _step(F.col("_cx"), F.col("_pcx")))
    y_delta = F.when(first_in_chunk, _step(F.col("_cy"), F.col("_bcy"))).otherwise(
        _step(F.col("_cy"), F.col("_pcy")))
    extra = ["weight"] if weighted else []
    if frame_flag:
        # Chunks split tracks between frames, so a chunk's first row starts a frame.
        new_frame = first_in_chunk | ~F.col("frame_id").eqNullSafe(F.col("_pframe"))
        extra.append(new_frame.alias("new_frame"))
    return stepped.select(
        *cols,
        x_delta.alias("x_delta"),
        y_delta.alias("y_delta"),
        velocity(x_delta, divisor).alias("x_velocity"),
        velocity(y_delta, divisor).alias("y_velocity"),
        *extra,
    )


def expand_copies(weighted: DataFrame, divisor: float = DEFAULT_VELOCITY_DIVISOR) -> DataFrame:
    """Turn weighted rows from :func:`with_motion` back into one row per copy.

    The first copy keeps the row's step.  Each later copy follows an identical
    row, so its step is its centre minus itself: 0.0, or NaN for a NaN centre,
    and 0.0 when the centre is null.
    """
    cols = [c for c in weighted.columns if c not in ("weight", *MOTION_COLUMNS)]
    k = F.explode(F.sequence(F.lit(1), F.col("weight")))
    rows = weighted.select("*", k.alias("_copy"))

    def again(lo, hi, delta):
        c = box_centre(lo, hi)
        return F.when(F.col("_copy") == 1, F.col(delta)).when(c.isNotNull(), c - c).otherwise(F.lit(0.0))

    xd = again("x_min", "x_max", "x_delta")
    yd = again("y_min", "y_max", "y_delta")
    return rows.select(
        *cols, xd.alias("x_delta"), yd.alias("y_delta"),
        velocity(xd, divisor).alias("x_velocity"), velocity(yd, divisor).alias("y_velocity"),
    )


def tracked_with_motion(det: DataFrame, divisor: float = DEFAULT_VELOCITY_DIVISOR,
                        frame_chunk: int = DEFAULT_FRAME_CHUNK) -> tuple[DataFrame, DataFrame]:
    """``(tracked rows, their motion rows)``: the first is the cheap input the
    second is computed from, with the same rows (used to size stored files)."""
    tracked = tracked_detections(det)
    return tracked, expand_copies(with_motion(tracked, divisor, frame_chunk, weighted=True), divisor)


def track_motion(det: DataFrame, divisor: float = DEFAULT_VELOCITY_DIVISOR,
                 frame_chunk: int = DEFAULT_FRAME_CHUNK) -> DataFrame:
    """Tracked detections with centre displacement and velocity per track.

    Exact copies are collapsed before the window and expanded after it, so a
    huge group of repeated rows is never sorted.
    """
    weighted = with_motion(tracked_detections(det), divisor, frame_chunk, weighted=True)
    return expand_copies(weighted, divisor)


def stored_layout_columns() -> list[str]:
    """Columns in the order the detection store keeps them."""
    return STORED_DETECTIONS_SCHEMA.fieldNames()


def stored_layout(motion: DataFrame) -> DataFrame:
    """Motion rows with their columns in stored order."""
    return motion.select(*stored_layout_columns())


def track_profiles(det: DataFrame, divisor: float = DEFAULT_VELOCITY_DIVISOR,
                   frame_chunk: int = DEFAULT_FRAME_CHUNK) -> DataFrame:
    """One row per track: classes, frame span, observations, missed frames,
    net centre shift and mean velocity."""
    # Profiles are aggregates: the inference time (a tie-break only) is not read.
    m = with_motion(tracked_detections(det.drop("timestamp")), divisor, frame_chunk,
                    frame_flag=True, weighted=True)
    return m.groupBy(*_TRACK).agg(
        F.array_sort(F.collect_set("class_name")).alias("classes"),
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        F.sum("weight").alias("observations"),
        F.count_if("new_frame").alias("_frames"),
        F.sum("x_delta").alias("x_shift"),
        F.sum("y_delta").alias("y_shift"),
    ).select(
        *_TRACK, "classes", "first_frame", "last_frame", "observations",
        (F.col("last_frame").cast("bigint") - F.col("first_frame") + 1 - F.col("_frames")).alias("missed_frames"),
        "x_shift", "y_shift",
        (F.col("x_shift") / F.col("observations") / F.lit(float(divisor))).alias("mean_x_velocity"),
        (F.col("y_shift") / F.col("observations") / F.lit(float(divisor))).alias("mean_y_velocity"),
    )


def duplicate_detections(det: DataFrame) -> DataFrame:
    """Tracked (video, track, frame) keys with more than one row."""
    t = tracked_detections(det)
    return (
        t.groupBy("video_id", "track_id", "frame_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("x_min", "y_min", "x_max", "y_max")).alias("distinct_boxes"),
        )
        .filter(F.col("copies") > 1)
    )
