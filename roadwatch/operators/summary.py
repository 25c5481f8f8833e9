"""Traffic summaries and per-video, per-day counts.

The summary keeps the pipeline's metric definitions: every class counts as a
vehicle, means weight rows (a track's first row contributes a zero
velocity), density is tracks per frame in which the class appears, and
congestion divides by the signed mean horizontal velocity.

Means are computed as ``sum(delta) / count / divisor``: the same value as
the mean of the velocities, but the sum of centre differences is exact for
coordinates stored as floats, so a mean of exactly zero stays zero and the
result does not depend on how rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import (
    DEFAULT_VELOCITY_DIVISOR,
    congestion_score,
    density_score,
    is_tracked,
)
from roadwatch.operators._util import broadcast_if_small
from roadwatch.operators.detections import tracked_detections
from roadwatch.operators.motion import task_count, track_motion, with_motion
from roadwatch.schemas import DEFAULT_PERIODS, SUMMARY_KEYS
from roadwatch.session import materialize


def _for_aggregates(det: DataFrame) -> DataFrame:
    """Drop the inference time before motion feeds an aggregate.

    The time only breaks ties between rows equal in every other order key;
    such rows fall in the same group, so aggregates do not depend on it, and
    the scan need not read it.
    """
    return det.drop("timestamp")


def filter_periods(det: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Keep the allowed periods; other periods vanish silently."""
    return det.filter(F.col("period").isin(list(periods)))


def summarize_motion(motion: DataFrame, divisor: float = DEFAULT_VELOCITY_DIVISOR) -> DataFrame:
    """Aggregate rows with motion into one summary row per date, camera,
    period and class (a null class is its own group).  Rows may carry a
    ``weight`` (collapsed exact copies); it counts as that many rows."""
    weight = F.col("weight") if "weight" in motion.columns else F.lit(1)
    # Each row counts for its track and for its frame, one bit in a word of 64 frames.  So tracks and
    # words are shuffled, not every frame of every group.
    word, bit = F.shiftright("frame_id", 6).cast("bigint"), F.col("frame_id").bitwiseAND(63).cast("int")
    track = F.struct(
        F.lit(True).alias("is_track"), F.col("track_id").alias("key"), F.lit(None).cast("bigint").alias("frames"),
        F.col("x_delta").alias("x"), F.col("y_delta").alias("y"), weight.cast("bigint").alias("n"))
    frames = F.struct(
        F.lit(False).alias("is_track"), word.alias("key"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("frames"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"), F.lit(None).cast("bigint").alias("n"))
    parts = (
        motion.select(*SUMMARY_KEYS, F.explode(F.array(track, frames)).alias("part")).select(*SUMMARY_KEYS, "part.*")
        .groupBy(*SUMMARY_KEYS, "is_track", "key")
        .agg(F.bit_or("frames").alias("frames"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum("n").alias("n"))
    )
    agg = parts.groupBy(*SUMMARY_KEYS).agg(
        F.count_if(F.col("is_track") & F.col("key").isNotNull()).alias("vehicle_count"),
        F.coalesce(F.sum(F.bit_count("frames")), F.lit(0)).cast("bigint").alias("frame_count"),
        F.sum("x").alias("_sx"),
        F.sum("y").alias("_sy"),
        F.sum("n").alias("_n"),
    )
    avg_x = (F.col("_sx") / F.col("_n") / F.lit(float(divisor))).alias("avg_x_velocity")
    avg_y = (F.col("_sy") / F.col("_n") / F.lit(float(divisor))).alias("avg_y_velocity")
    return agg.select(
        *SUMMARY_KEYS, "vehicle_count", avg_x, avg_y, "frame_count"
    ).select(
        *SUMMARY_KEYS, "vehicle_count", "avg_x_velocity", "avg_y_velocity", "frame_count",
        density_score().alias("density_score"),
        congestion_score().alias("congestion_score"),
    )


def traffic_summary(det: DataFrame, periods=DEFAULT_PERIODS,
                    divisor: float = DEFAULT_VELOCITY_DIVISOR) -> DataFrame:
    """Summary for every date, camera, period and class at once.

    Periods are filtered before motion is computed: a track never spans two
    periods (a period is part of its video), so the filter is pushed to the
    scan without changing any track.  The rows are counted first, to spread them over enough tasks.
    """
    rows = tracked_detections(_for_aggregates(filter_periods(det, periods)))
    return summarize_motion(with_motion(rows, divisor, weighted=True, tasks=task_count(rows)), divisor)


def stamp_run(df: DataFrame, run_ts=None, column: str = "timestamp") -> DataFrame:
    """Add the processing time as a timestamp column (now by default)."""
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return df.withColumn(column, ts)


def latest_runs(summaries: DataFrame) -> DataFrame:
    """Each date's rows of its latest run, from a summary table to which every run appends.

    The latest run of a date is the one with its greatest ``timestamp``.  A group that only an
    earlier run has does not show, and rows that a retried write appended twice count once.
    """
    latest = summaries.groupBy("date").agg(F.max("timestamp").alias("timestamp"))
    return summaries.join(latest, ["date", "timestamp"], "left_semi").distinct()


def late_dates(det: DataFrame, summaries: DataFrame) -> DataFrame:
    """Dates with detections made at or after the date's latest run, or without a run.

    Detections carry their time as ISO text in UTC and are compared as text.  Values that
    are no day of the calendar (``dd-MM-yyyy``) are left out.
    """
    runs = summaries.groupBy("date").agg(F.max("timestamp").alias("run"))
    run = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("run").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss")
    day = F.try_to_timestamp("date", F.lit("dd-MM-yyyy"))
    # Each detection is compared by itself: finding the newest of a day would sort all their times.
    return (
        det.select("date", "timestamp").where(F.date_format(day, "dd-MM-yyyy") == F.col("date"))
        .join(broadcast_if_small(runs.select("date", run.alias("run"))), "date", "left")
        .where(F.col("run").isNull() | (F.col("timestamp") >= F.col("run"))).select("date").distinct()
    )


def late_summaries(det: DataFrame, summaries: DataFrame, run_ts=None) -> DataFrame:
    """New summary rows, stamped with the run, for the dates that :func:`late_dates` finds.

    Only the videos of these dates are read again, each as a whole, so motion is that of
    the full table.
    """
    due = materialize(late_dates(det, summaries), "late-dates")
    videos = det.join(due, "date", "left_semi").select("video_id").distinct()
    return stamp_run(traffic_summary(det.join(videos, "video_id", "left_semi")).join(due, "date", "left_semi"), run_ts)


def approx_vehicle_counts(det: DataFrame, periods=DEFAULT_PERIODS, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tracks per summary group (HyperLogLog++), with
    exact row counts.  Needs no shuffle of distinct keys."""
    t = filter_periods(det, periods).filter(is_tracked("track_id"))
    return t.groupBy(*SUMMARY_KEYS).agg(
        F.approx_count_distinct(F.col("track_id").cast("bigint"), rsd).alias("approx_vehicle_count"),
        F.count(F.lit(1)).alias("rows"),
    )


def velocity_quantiles(det: DataFrame, periods=DEFAULT_PERIODS,
                       divisor: float = DEFAULT_VELOCITY_DIVISOR, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of horizontal velocity per
    summary group, from mergeable quantile sketches."""
    m = track_motion(_for_aggregates(filter_periods(det, periods)), divisor)
    q = F.percentile_approx("x_velocity", [0.5, 0.9], accuracy)
    return m.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        *SUMMARY_KEYS, "rows",
        F.col("_q")[0].alias("median_x_velocity"),
        F.col("_q")[1].alias("p90_x_velocity"),
    )


def per_video_stats(det: DataFrame) -> DataFrame:
    """Per video: frames with detections, rows, tracked rows and tracks."""
    tracked = is_tracked("track_id")
    return det.groupBy("video_id").agg(
        F.count_distinct("frame_id").alias("frames"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(tracked).alias("tracked_rows"),
        F.count_distinct(F.when(tracked, F.col("track_id").cast("bigint"))).alias("tracks"),
    )


def day_row_counts(det: DataFrame) -> DataFrame:
    """Rows and tracked rows per stored day."""
    return det.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_tracked("track_id")).alias("tracked_rows"),
    )


def class_frequency(det: DataFrame) -> DataFrame:
    """Each class's share of a day's detection rows, null classes excluded.

    Per-class counts are aggregated first; the day total is a window over
    those few grouped rows, not over the detections.
    """
    from pyspark.sql import Window

    counts = det.filter(F.col("class_name").isNotNull()).groupBy("date", "class_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    day = Window.partitionBy("date")
    return counts.withColumn("proportion", F.col("rows") / F.sum("rows").over(day))


def camera_daily_trend(det: DataFrame, periods=DEFAULT_PERIODS,
                       divisor: float = DEFAULT_VELOCITY_DIVISOR) -> DataFrame:
    """Per camera, class and day: vehicles, observations and mean speed, with
    the change in vehicles since the camera's previous day with that class.

    Vehicles are distinct tracks of the day (a track belongs to one video).
    Speed is the magnitude of the per-observation velocity.  Days are ordered
    as calendar dates; the day-over-day window runs over the small daily table.
    """
    from pyspark.sql import Window

    rows = tracked_detections(_for_aggregates(filter_periods(det, periods)))
    m = with_motion(rows, divisor, weighted=True)
    speed = F.sqrt(F.col("x_velocity") * F.col("x_velocity") + F.col("y_velocity") * F.col("y_velocity"))
    daily = m.groupBy("camera", "class_name", "date").agg(
        F.count_distinct("video_id", "track_id").alias("vehicles"),
        F.sum("weight").alias("observations"),
        F.sum(speed).alias("_speed"),
    ).withColumn("mean_speed", F.col("_speed") / F.col("observations")).drop("_speed")
    w = Window.partitionBy("camera", "class_name").orderBy(F.try_to_date(F.col("date"), "dd-MM-yyyy"), "date")
    prev = F.lag("vehicles").over(w)
    return daily.select(
        "camera", "class_name", "date", "vehicles", "observations", "mean_speed",
        prev.alias("previous_vehicles"), (F.col("vehicles") - prev).alias("vehicle_change"),
    )


def video_stats(frames: DataFrame, det: DataFrame) -> DataFrame:
    """Per video: frames decoded (from ``frames``, one row per decoded frame)
    and detection rows produced; videos without detections get 0 rows."""
    decoded = frames.groupBy("video_id").agg(F.count_distinct("frame_id").alias("frames"))
    rows = det.groupBy("video_id").agg(F.count(F.lit(1)).alias("rows"))
    return decoded.join(rows, "video_id", "left").select(
        "video_id", "frames", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )


def busiest_periods(det: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the ``n`` camera periods with the most tracks per frame.

    Over every tracked row (all classes, all periods): vehicles = distinct
    tracks, frames = distinct frames of the video, density = vehicles per
    frame.  Ties are ranked by camera, then period.  The ranking window runs
    over one row per video and keeps the top ``n`` per day, which Spark limits
    before its shuffle.
    """
    from pyspark.sql import Window

    t = det.filter(is_tracked("track_id")).select(
        "date", "camera", "period", F.col("track_id").cast("bigint").alias("track_id"), "frame_id")
    per = t.groupBy("date", "camera", "period").agg(
        F.count_distinct("track_id").alias("vehicle_count"),
        F.count_distinct("frame_id").alias("frame_count"),
    ).withColumn("density_score", density_score())
    w = Window.partitionBy("date").orderBy(
        F.col("density_score").desc_nulls_last(), F.col("camera").asc_nulls_first(), F.col("period").asc_nulls_first())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "date", "rank", "camera", "period", "vehicle_count", "frame_count", "density_score")
