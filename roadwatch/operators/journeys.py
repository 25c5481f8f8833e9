"""How long tracks stay in view, when, and where they enter and leave the picture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.clips import DEFAULT_RATE
from roadwatch.operators.detections import tracked_detections
from roadwatch.operators.motion import TRACK_ORDER

_TRACK = ["video_id", "track_id"]
PICTURE_SIDE = 480


def track_dwell_times(det: DataFrame) -> DataFrame:
    """Per camera and class, how many frames tracks stay in view, gaps included.

    A track counts once in every camera and class its rows carry, with its whole dwell.
    The median and 90th percentile are exact: they are read off the number of tracks at
    each dwell, a table that is small however many tracks there are.
    """
    track, group = Window.partitionBy(*_TRACK), Window.partitionBy("camera", "class_name")
    dwell = F.max("last").over(track).cast("bigint") - F.min("first").over(track) + 1
    counts = (
        tracked_detections(det).groupBy(*_TRACK, "camera", "class_name")
        .agg(F.min("frame_id").alias("first"), F.max("frame_id").alias("last"))
        .select("camera", "class_name", dwell.alias("dwell"))
        .groupBy("camera", "class_name", "dwell").agg(F.count("*").alias("n"))
        .withColumns({"reached": F.sum("n").over(group.orderBy("dwell")), "total": F.sum("n").over(group)})
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("dwell")))

    return counts.groupBy("camera", "class_name").agg(
        F.sum("n").alias("tracks"), F.min("dwell").alias("min_frames"), percentile(50).alias("median_frames"),
        (F.sum(F.col("dwell") * F.col("n")) / F.sum("n")).alias("mean_frames"),
        percentile(90).alias("p90_frames"), F.max("dwell").alias("max_frames"))


def picture_zone(x: Column, y: Column) -> Column:
    """One of nine zones, row by row from the top left; null for a missing or NaN centre."""

    def third(v: Column) -> Column:
        inside = F.least(F.greatest(v / (PICTURE_SIDE / 3), F.lit(0.0)), F.lit(2.0))
        return F.when(~F.isnan(v), F.floor(inside).cast("int"))

    return 3 * third(y) + third(x)


def turning_movement_counts(det: DataFrame) -> DataFrame:
    """Tracks by the zones of their first and last box, per day, camera, period and class.

    A track counts once in every group its rows carry, with the zones of the whole track.
    """
    groups = ["date", "camera", "period", "class_name"]
    place = F.struct(*TRACK_ORDER[:5])  # frame and corners: enough to order boxes and find their centre
    track = Window.partitionBy(*_TRACK)

    def zone(end: str) -> Column:
        corner = F.col(end)
        return picture_zone(
            (corner["x_min"].cast("double") + corner["x_max"]) / 2, (corner["y_min"].cast("double") + corner["y_max"]) / 2)

    return (
        tracked_detections(det).groupBy(*_TRACK, *groups).agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .withColumns({"first": F.min("first").over(track), "last": F.max("last").over(track)})
        .groupBy(*groups, zone("first").alias("entry_zone"), zone("last").alias("exit_zone"))
        .agg(F.count("*").alias("vehicles"))
    )


def _minute(frame: Column) -> Column:
    """The minute of a frame at ``frames / seconds``, exactly: whole numbers only, rounded down."""
    shown = frame.cast("decimal(12,0)") * F.col("seconds").cast("decimal(18,0)")
    a_minute = F.col("frames").cast("decimal(18,0)") * F.lit(60).cast("decimal(2,0)")
    return F.call_function("div", shown - F.pmod(shown, a_minute), a_minute).cast("int")


def traffic_by_minute(det: DataFrame, rates: DataFrame) -> DataFrame:
    """Tracks in view and tracks entering in each minute, per day, camera, period and class.

    ``rates`` gives ``frames`` per ``seconds`` of a ``video_id``; others run at
    ``clips.DEFAULT_RATE``.  A track is in view from its first to its last frame and counts
    once in every group its rows carry.  Only the minutes in which a group changes are
    summed; the minutes between are filled in afterwards, so a long track costs no more than
    a short one.
    """
    groups = ["date", "camera", "period", "class_name"]
    track, group = Window.partitionBy(*_TRACK), Window.partitionBy(*groups).orderBy("minute")
    frames, seconds = DEFAULT_RATE
    tracks = (
        tracked_detections(det).groupBy(*_TRACK, *groups).agg(F.min("frame_id").alias("first"), F.max("frame_id").alias("last"))
        .withColumns({"first": F.min("first").over(track), "last": F.max("last").over(track)})
        .join(rates.select("video_id", "frames", "seconds"), "video_id", "left")
        .withColumns({"frames": F.coalesce("frames", F.lit(frames)), "seconds": F.coalesce("seconds", F.lit(seconds))})
    )
    changes = F.array(
        F.struct(_minute(F.col("first")).alias("minute"), F.lit(1).alias("entered"), F.lit(0).alias("left")),
        F.struct((_minute(F.col("last")) + 1).alias("minute"), F.lit(0).alias("entered"), F.lit(1).alias("left")))
    return (
        tracks.select(*groups, F.inline(changes))
        .groupBy(*groups, "minute").agg(F.sum("entered").alias("entered"), F.sum("left").alias("left"))
        .withColumns({"vehicles": F.sum(F.col("entered") - F.col("left")).over(group), "until": F.lead("minute").over(group)})
        .where("vehicles > 0")
        .select(*groups, F.explode(F.sequence("minute", F.col("until") - 1)).alias("at"), "vehicles", "entered", "minute")
        .select(*groups, F.col("at").alias("minute"), "vehicles", F.when(F.col("at") == F.col("minute"), F.col("entered")).otherwise(0).alias("entered"))
    )
