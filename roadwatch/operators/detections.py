"""Shaping detector output: raw box arrays, nested frame records, flat rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import is_tracked, safe_track_id, video_id_keys
from roadwatch.operators._util import broadcast_if_small

BOX_FIELDS = ["x_min", "y_min", "x_max", "y_max", "track_id", "conf", "class_name"]


def run_stamp(run_ts: _dt.datetime | None = None) -> str:
    """Processing time as ISO text with microseconds (``yyyy-MM-ddTHH:mm:ss.ffffff``)."""
    ts = run_ts or _dt.datetime.now()
    return ts.isoformat(timespec="microseconds")


def explode_frame_records(frames: DataFrame) -> DataFrame:
    """One row per box of each frame record, keyed by the camera, date and
    period parsed from the video id.  Null or empty arrays give no rows."""
    d = F.col("d")
    return frames.select(
        "video_id", "timestamp", "frame_id", F.explode("detections").alias("d")
    ).select(
        "video_id", "timestamp", "frame_id",
        d["x_min"].alias("x_min"), d["y_min"].alias("y_min"),
        d["x_max"].alias("x_max"), d["y_max"].alias("y_max"),
        d["track_id"].alias("track_id"), d["conf"].alias("confiance"),
        d["class_name"].alias("class_name"),
        *video_id_keys("video_id"),
    )


def nest_boxes_into_frames(det: DataFrame) -> DataFrame:
    """One record per (video, frame) holding the frame's boxes, sorted.

    Boxes are ordered by their fields (nulls first, NaN above numbers); the
    record's timestamp is the least among its rows.  Collecting is partial
    (map-side) so repeated frames are combined before the shuffle.
    """
    box = F.struct(
        "x_min", "y_min", "x_max", "y_max",
        F.col("track_id").cast("float").alias("track_id"),
        F.col("confiance").alias("conf"),
        "class_name",
    )
    return det.groupBy("video_id", "frame_id").agg(
        F.min("timestamp").alias("timestamp"),
        F.sort_array(F.collect_list(box)).alias("detections"),
    ).select("video_id", "frame_id", "timestamp", "detections")


def normalize_raw_boxes(raw: DataFrame, classes: DataFrame) -> DataFrame:
    """Typed boxes from raw detector arrays, with class names.

    A 7-wide array is four corners, track id, confidence and class id; a
    6-wide array has no track id.  Other widths are skipped.  Unknown class
    ids give a null name.
    """
    b = F.col("box")
    width = F.size(b)
    tracked = width == 7
    track = F.get(b, 4)
    boxes = (
        raw.select("video_id", "frame_id", F.posexplode("boxes").alias("box_no", "box"))
        .filter(width.isin(6, 7))
        .select(
            "video_id", "frame_id", F.col("box_no").cast("int").alias("box_no"),
            F.get(b, 0).alias("x_min"), F.get(b, 1).alias("y_min"),
            F.get(b, 2).alias("x_max"), F.get(b, 3).alias("y_max"),
            F.when(tracked, safe_track_id(track)).cast("bigint").alias("track_id"),
            F.when(tracked, F.get(b, 5)).otherwise(F.get(b, 4)).alias("conf"),
            F.when(tracked, F.get(b, 6)).otherwise(F.get(b, 5)).try_cast("int").alias("class_id"),
        )
    )
    names = broadcast_if_small(classes.select("class_id", "class_name"))
    return boxes.join(names, "class_id", "left").select(
        "video_id", "frame_id", "box_no", "x_min", "y_min", "x_max", "y_max",
        "track_id", "conf", "class_id", "class_name",
    )


def raw_boxes_to_frame_records(raw: DataFrame, classes: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Per-frame typed records from raw arrays, stamped with the run time.

    Exact repeats of a raw frame row count once.  Frames with no valid box
    give no record.  Boxes keep their position order.
    """
    stamp = run_ts or run_stamp()
    boxes = normalize_raw_boxes(raw.dropDuplicates(["video_id", "frame_id", "boxes"]), classes)
    item = F.struct(
        "box_no", "x_min", "y_min", "x_max", "y_max",
        F.col("track_id").cast("float").alias("track_id"), "conf", "class_name",
    )
    nested = boxes.groupBy("video_id", "frame_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    detections = F.transform(
        "items", lambda x: F.struct(*[x[f].alias(f) for f in BOX_FIELDS])
    )
    return nested.select(
        "video_id", F.lit(stamp).alias("timestamp"), "frame_id", detections.alias("detections")
    )


def tracked_detections(det: DataFrame) -> DataFrame:
    """Detections that belong to a track, with the track id as a whole number.

    Untracked rows (null or NaN id) are removed here so that no later step can
    count them as one shared track.
    """
    return det.filter(is_tracked("track_id")).withColumn("track_id", safe_track_id("track_id"))
