"""Where people and vehicles come so close that their boxes overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.detections import tracked_detections

PERSON = "person"
# Side of a grid cell in pixels, and cells along each side of the picture.
CELL, CELLS = 60, 8
_PLACE = ["video_id", "frame_id", "column", "row"]
_CORNERS = ["x_min", "y_min", "x_max", "y_max"]


def _cell(at: Column) -> Column:
    """The grid cell of a coordinate; what lies outside the picture counts to the cell at its edge."""
    return F.greatest(F.lit(0), F.least(F.lit(CELLS - 1), F.floor(at / CELL))).cast("int")


def person_vehicle_encounters(det: DataFrame) -> DataFrame:
    """One row per person and vehicle whose boxes overlap in at least one frame of a video.

    Returns the tracks, the first and last frame in which they meet, the number of such
    frames and the greatest overlap (shared area over joint area).  Every class but
    ``person`` is a vehicle; rows without a class or track, and boxes with a NaN, null or
    infinite corner, are left out.  Touching edges are no overlap and repeated rows change nothing.

    Boxes are dealt to the cells of a grid that they touch and joined within a cell, so a
    crowded frame is spread over many tasks and only neighbours are compared.  Two boxes
    that share several cells meet in the cell where their shared area begins.  Repeated rows
    are removed where they are joined, so every box travels once.
    """
    infinite = F.lit(float("inf"))
    boxes = tracked_detections(det).where("class_name IS NOT NULL").select(
        "video_id", "frame_id", "track_id", (F.col("class_name") == PERSON).alias("is_person"), *(F.col(c).cast("double").alias(c) for c in _CORNERS))
    for corner in _CORNERS:
        boxes = boxes.where(~F.isnan(corner) & (F.abs(corner) < infinite))
    boxes = boxes.where("x_min < x_max AND y_min < y_max")
    dealt = (
        boxes.withColumn("column", F.explode(F.sequence(_cell(F.col("x_min")), _cell(F.col("x_max")))))
        .withColumn("row", F.explode(F.sequence(_cell(F.col("y_min")), _cell(F.col("y_max")))))
        .repartition(*_PLACE).distinct()
    )
    p, v = dealt.where("is_person").alias("p"), dealt.where("NOT is_person").alias("v")
    left, top = F.greatest("p.x_min", "v.x_min"), F.greatest("p.y_min", "v.y_min")
    width, height = F.least("p.x_max", "v.x_max") - left, F.least("p.y_max", "v.y_max") - top
    same_cell = [F.col(f"p.{c}") == F.col(f"v.{c}") for c in _PLACE]
    met = p.join(v, [*same_cell, F.col("p.track_id") != F.col("v.track_id"), width > 0, height > 0,
                     F.col("p.column") == _cell(left), F.col("p.row") == _cell(top)])

    def area(side: str) -> Column:
        return (F.col(f"{side}.x_max") - F.col(f"{side}.x_min")) * (F.col(f"{side}.y_max") - F.col(f"{side}.y_min"))

    shared = width * height
    by_frame = met.groupBy(F.col("p.video_id").alias("video_id"), F.col("p.track_id").alias("person_track"),
                           F.col("v.track_id").alias("vehicle_track"), F.col("p.frame_id").alias("frame_id")).agg(
        F.max(shared / (area("p") + area("v") - shared)).alias("iou"))
    return by_frame.groupBy("video_id", "person_track", "vehicle_track").agg(
        F.min("frame_id").alias("first_frame"), F.max("frame_id").alias("last_frame"), F.count("*").alias("frames"), F.max("iou").alias("max_iou"))
