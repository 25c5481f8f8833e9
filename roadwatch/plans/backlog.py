"""Working off raw detector output that piled up: from boxes to stored detections and their summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators import detections as shape
from roadwatch.operators import motion, summary, tracking
from roadwatch.plans.daily import flat_detections
from roadwatch.session import discard, materialize
from roadwatch.sources import detection_store as store
from roadwatch.sources.sinks import append_rows


def settle_deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(frames, conflicts)``: frames delivered with one set of boxes, and those with several.

    ``frames`` holds each (video, frame) once, however often it came.  ``conflicts`` holds
    the differing deliveries, each once.
    """
    # Where the least and the greatest delivery are equal, all are.
    frames = raw.groupBy("video_id", "frame_id").agg(F.min("boxes").alias("boxes"), F.max("boxes").alias("_last"))
    agreed = F.col("boxes").eqNullSafe(F.col("_last"))
    differing = frames.where(~agreed).select("video_id", "frame_id")
    return frames.where(agreed).drop("_last"), raw.join(differing, ["video_id", "frame_id"], "left_semi").distinct()


def complete_tracks(boxes: DataFrame) -> DataFrame:
    """Typed boxes that all have a track id.

    A video with any given id keeps its given ids and loses the boxes without one; the
    boxes of other videos are tracked here.
    """
    given = boxes.where("track_id IS NOT NULL")
    known = given.select("video_id").distinct()
    unknown = boxes.join(known, "video_id", "left_anti")
    found = unknown.drop("track_id").join(tracking.track_objects(unknown), ["video_id", "frame_id", "box_no"])
    return given.unionByName(found)


def summarise_backlog(raw: DataFrame, classes: DataFrame, store_root: str, quarantine: str, sink, run_ts: dt.datetime) -> DataFrame:
    """Type, track, store and summarise raw detector output; returns the summary rows.

    Detections go with their motion to the store at ``store_root``, where only the partitions
    of this run are replaced.  Frames that were delivered with differing boxes are
    appended to ``quarantine`` (a Parquet folder) instead.  The summary, stamped with
    ``run_ts``, is appended to ``sink``.  Delivering a frame again changes no result.
    """
    frames, conflicts = settle_deliveries(raw)
    conflicts.withColumn("found_at", F.lit(run_ts)).write.mode("append").parquet(quarantine)
    boxes = materialize(shape.normalize_raw_boxes(frames, classes), "typed-boxes")
    det = flat_detections(complete_tracks(boxes), shape.run_stamp(run_ts))
    moved = materialize(motion.stored_layout(motion.track_motion(det)), "backlog-detections")
    discard(boxes)
    store.write_detections(moved, store_root)
    result = materialize(summary.summarize_motion(summary.filter_periods(moved)), "backlog-summary")
    discard(moved)
    append_rows(summary.stamp_run(result, run_ts), sink)
    return result
