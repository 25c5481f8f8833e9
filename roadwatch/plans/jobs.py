"""One job per product query.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads the tables it needs from ``data_dir`` (one Parquet file per table) and
returns a DataFrame.  Jobs with side effects (publishing messages, storing
detections, writing reports) write to the locations they are given, or to a
fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import split_video_id
from roadwatch.operators import catalogue as cat
from roadwatch.operators import detections as shape
from roadwatch.operators import manifest as mf
from roadwatch.operators import clips, encounters, journeys, motion, previews, quality, summary, vision
from roadwatch.operators._util import broadcast_if_small
from roadwatch.operators.regions import RegionDetector
from roadwatch.schemas import DEFAULT_CAMERAS, DEFAULT_PERIODS, STORED_DETECTIONS_SCHEMA
from roadwatch.session import materialize, run_folder
from roadwatch.sources import detection_store as store
from roadwatch.sources.message_log import TableLog, publish, read_messages
from roadwatch.sources.sinks import (
    ParquetTable,
    append_rows,
    overwrite_parquet,
    read_rows,
    snapshot_work_list,
    write_text_report,
)
from roadwatch.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Root of the footage tree as it appears in the listing.
DEFAULT_FOOTAGE_ROOT = "file:/videos/cameras"
# Default reporting window of the coverage report (dd-MM-yyyy, inclusive).
DEFAULT_COVERAGE_WINDOW = ("02-03-2026", "01-05-2026")


def _det(spark, data_dir):
    return read_table(spark, data_dir, "detections")


def _log(data_dir):
    return TableLog(table_path(data_dir, "manifest_log"))


def _day(det: DataFrame, day: str | None) -> str:
    return day if day is not None else store.latest_day(det)


def _now() -> _dt.datetime:
    # With its zone: PySpark reads a time without one as the driver's local time.
    return _dt.datetime.now(_dt.timezone.utc)


# ---------------------------------------------------------------- detections

def explode_frame_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per box of every frame record, with camera, date and period from the video id."""
    return shape.explode_frame_records(read_table(spark, data_dir, "frame_records"))


def nest_boxes_into_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per video frame holding all its detection rows' boxes, sorted."""
    return shape.nest_boxes_into_frames(_det(spark, data_dir))


def normalize_raw_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed boxes with track id, confidence and class name from raw detector arrays; malformed boxes are skipped."""
    return shape.normalize_raw_boxes(read_table(spark, data_dir, "raw_boxes"), read_table(spark, data_dir, "classes"))


def raw_boxes_to_frame_records(spark: SparkSession, data_dir: str, run_ts: str | None = None) -> DataFrame:
    """Per-frame records of the valid raw boxes, stamped with the run time."""
    return shape.raw_boxes_to_frame_records(
        read_table(spark, data_dir, "raw_boxes"), read_table(spark, data_dir, "classes"),
        run_ts or shape.run_stamp(),
    )


def tracked_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections that belong to a track, with whole-number track ids."""
    return shape.tracked_detections(_det(spark, data_dir))


def track_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked detection with its centre displacement and velocity since the track's previous observation."""
    return motion.track_motion(_det(spark, data_dir))


def track_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track: classes, frame span, observations, missed frames, net shift and mean velocity."""
    return motion.track_profiles(_det(spark, data_dir))


def track_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and class, how many frames tracks stay in view: count, least, median, mean, 90th percentile, greatest."""
    return journeys.track_dwell_times(_det(spark, data_dir))


def turning_movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per day, camera, period and class by the picture zones in which they enter and leave."""
    return journeys.turning_movement_counts(_det(spark, data_dir))


def traffic_by_minute(spark: SparkSession, data_dir: str, root: str = DEFAULT_FOOTAGE_ROOT) -> DataFrame:
    """Vehicles in view and entering, minute by minute of each recording, by its own frame rate."""
    footage = read_table(spark, data_dir, "footage")
    named = cat.video_catalogue(footage.select("path", F.octet_length("content").alias("length")), root).select("path", "video_id")
    return journeys.traffic_by_minute(_det(spark, data_dir), clips.frame_rates(footage).join(named, "path"))


def person_vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person and vehicle whose boxes overlap in a video: when, how often and how closely."""
    return encounters.person_vehicle_encounters(_det(spark, data_dir))


def duplicate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with more than one row in the same frame, and how many distinct boxes those rows hold."""
    return motion.duplicate_detections(_det(spark, data_dir))


def frame_ordered_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's tracked detections numbered in frame order, as laid out in stored files."""
    return previews.frame_ordered_detections(_det(spark, data_dir))


def first_detections_per_video(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` tracked detections of every video in frame order."""
    return previews.first_detections(_det(spark, data_dir), n)


def frame_zero_detections(spark: SparkSession, data_dir: str, frame_id: int = 0, n: int = 10) -> DataFrame:
    """Up to ``n`` tracked detections of one frame (frame 0 by default) of every video."""
    return previews.frame_detections(_det(spark, data_dir), frame_id, n)


def last_detections_per_video(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` tracked detections with the highest frame numbers of every video."""
    return previews.last_detections(_det(spark, data_dir), n)


def video_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored video id split into camera, date, period start and end, read from the right."""
    p = split_video_id("video_id")
    return _det(spark, data_dir).select("video_id").distinct().select(
        "video_id", p["camera"].alias("camera"), p["date"].alias("date"),
        p["period_start"].alias("period_start"), p["period_end"].alias("period_end"),
    )


def write_detections_partitioned(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the motion rows of the detections table; return them read back."""
    root = store_root or run_folder(spark, "detection_store")
    tracked, moved = motion.tracked_with_motion(_det(spark, data_dir))
    store.write_detections(motion.stored_layout(moved), root)
    return store.read_store(spark, root).select(*motion.stored_layout_columns())


def build_day_detections(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Frame records to stored detections with motion; return them read back."""
    root = store_root or run_folder(spark, "detection_store")
    rows = shape.explode_frame_records(read_table(spark, data_dir, "frame_records"))
    tracked, moved = motion.tracked_with_motion(rows)
    store.write_detections(motion.stored_layout(moved), root)
    return store.read_store(spark, root).select(*motion.stored_layout_columns())


def read_day_detections(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """One stored day's detections (the latest day by default); fails when the day is absent."""
    det = _det(spark, data_dir)
    return store.read_day(det, _day(det, day))


# ------------------------------------------------------------------ summary

def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic summary of every date, camera, period and class: tracks, frames, mean velocities, density, congestion."""
    return summary.traffic_summary(_det(spark, data_dir))


def refresh_late_days(spark: SparkSession, data_dir: str, table: ParquetTable, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Summarise again the days that gained detections since their last run in ``table``; return the rows appended."""
    fresh = summary.late_summaries(_det(spark, data_dir), read_rows(spark, table), run_ts or _now())
    fresh = materialize(fresh, "late-summaries")
    append_rows(fresh, table)
    return fresh


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tracks per summary group (within a few percent), for very large days."""
    return summary.approx_vehicle_counts(_det(spark, data_dir))


def velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of horizontal velocity per summary group."""
    return summary.velocity_quantiles(_det(spark, data_dir))


def per_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored video: frames with detections, rows, tracked rows and tracks."""
    return summary.per_video_stats(_det(spark, data_dir))


def day_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and tracked rows per stored day: the gate before checks and summaries."""
    return summary.day_row_counts(_det(spark, data_dir))


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's share of a day's detection rows."""
    return summary.class_frequency(_det(spark, data_dir))


def aggregate_day_traffic(spark: SparkSession, data_dir: str, day: str | None = None,
                          run_ts: _dt.datetime | None = None, sink=None) -> DataFrame:
    """One day's summary, stamped with the run time and appended to ``sink``."""
    det = _det(spark, data_dir)
    rows = store.read_day(det, _day(det, day))
    out = summary.stamp_run(summary.traffic_summary(rows), run_ts or _now())
    append_rows(out, sink or ParquetTable(run_folder(spark, "traffic_summary")))
    return out


# ------------------------------------------------------------------ quality

def check_day_presence(spark: SparkSession, data_dir: str, day: str | None = None,
                       cameras=DEFAULT_CAMERAS, periods=DEFAULT_PERIODS) -> DataFrame:
    """Whether one day (the latest by default) covers the expected cameras and periods; fails on an empty day."""
    det = _det(spark, data_dir)
    d = _day(det, day)
    return quality.presence(store.read_day(det, d), cameras, periods)


def validate_day_detections(spark: SparkSession, data_dir: str, day: str | None = None,
                            enforce: bool = False) -> DataFrame:
    """Rule-by-rule validation of one day; fails on an empty day, and with ``enforce`` on any failed rule."""
    det = _det(spark, data_dir)
    d = _day(det, day)
    results = quality.validate(store.read_day(det, d).drop("date"))
    if enforce:
        failed = quality.first_failure(results)
        if failed is not None:
            raise quality.ValidationFailed(f"validation of {d} failed: {failed}")
    return results


def day_quality_report(spark: SparkSession, data_dir: str, day: str | None = None,
                       report_root: str | None = None) -> DataFrame:
    """Write the day's text report (replacing an earlier one); return its lines."""
    det = _det(spark, data_dir)
    d = _day(det, day)
    lines = quality.quality_report(store.read_day(det, d))
    root = report_root or run_folder(spark, "reports")
    write_text_report(lines, f"{root}/reports/date={d}/data_quality_report.txt", quality.REPORT_ORDER)
    return lines


def presence_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence check for every stored day at once."""
    return quality.presence_by_day(_det(spark, data_dir))


def validation_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation rule for every stored day at once."""
    return quality.validation_by_day(_det(spark, data_dir))


def coverage_exceptions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: expected cameras or periods that are missing, and present values that are not allowed."""
    return quality.coverage_exceptions(_det(spark, data_dir))


def day_cameras_and_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cameras and periods present on each stored day."""
    return quality.day_cameras_and_periods(_det(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, missing values in the columns the checks require."""
    return quality.missing_value_counts(_det(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and column: position, type and present values, with the day's row count."""
    return quality.column_profile(_det(spark, data_dir))


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with a null, or a NaN in a floating column."""
    return quality.rows_with_missing_values(_det(spark, data_dir))


def schema_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stored columns differ from the day schema the validator expects, position by position."""
    return quality.schema_differences_frame(spark, _det(spark, data_dir))


def sample_video_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the sample video id of the quality report and its parts."""
    return quality.sample_video_parts(_det(spark, data_dir))


# ----------------------------------------------------------------- manifest

def parse_manifest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every camera-topic message with its six decoded fields; invalid JSON gives nulls."""
    return mf.parse_manifest(read_messages(spark, _log(data_dir)))


def pending_videos(spark: SparkSession, data_dir: str, run_day: str | None = None,
                   snapshot_root: str | None = None) -> DataFrame:
    """Distinct ready videos; snapshot them for run day ``run_day`` (yyyy-MM-dd)."""
    pending = mf.pending_videos(mf.parse_manifest(read_messages(spark, _log(data_dir))))
    root = snapshot_root or run_folder(spark, "metadata")
    snapshot_work_list(pending, root, run_day or _dt.date.today().isoformat())
    return pending


def invalid_manifest_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Messages with invalid JSON or a missing field, also appended to a quarantine table."""
    bad = mf.invalid_messages(read_messages(spark, _log(data_dir), topic_pattern=".*"))
    append_rows(bad, ParquetTable(quarantine or run_folder(spark, "quarantine")))
    return bad


def topic_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic with its camera name and message count."""
    return mf.topic_cameras(read_table(spark, data_dir, "manifest_log"))


def manifest_camera_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages whose camera field disagrees with their topic's camera."""
    return mf.camera_mismatches(read_messages(spark, _log(data_dir)))


def manifest_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per announced path: messages, ready messages and broker time span."""
    return mf.message_counts(read_messages(spark, _log(data_dir)))


# ---------------------------------------------------------------- catalogue

def _files(spark, data_dir):
    return read_table(spark, data_dir, "video_files")


def video_catalogue(spark: SparkSession, data_dir: str, root: str = DEFAULT_FOOTAGE_ROOT) -> DataFrame:
    """Every well-named video file of the listing with camera, date, period, video id and size."""
    return cat.video_catalogue(_files(spark, data_dir), root)


def camera_coverage_gaps(spark: SparkSession, data_dir: str, root: str = DEFAULT_FOOTAGE_ROOT,
                         first_day: str = DEFAULT_COVERAGE_WINDOW[0],
                         last_day: str = DEFAULT_COVERAGE_WINDOW[1]) -> DataFrame:
    """Per camera and day of the reporting window: expected periods without a file, and why."""
    return cat.coverage_gaps(_files(spark, data_dir), root, first_day, last_day)


def unprocessed_videos(spark: SparkSession, data_dir: str, root: str = DEFAULT_FOOTAGE_ROOT) -> DataFrame:
    """Catalogued videos with no stored detection yet."""
    return cat.unprocessed_videos(cat.video_catalogue(_files(spark, data_dir), root), _det(spark, data_dir))


def _latest_catalogued_day(catalogue: DataFrame) -> str | None:
    return store.latest_day(catalogue)


def ingest_day_videos(spark: SparkSession, data_dir: str, run_day: str | None = None,
                      periods=DEFAULT_PERIODS, root: str = DEFAULT_FOOTAGE_ROOT,
                      log=None, gaps_root: str | None = None) -> DataFrame:
    """Announce one day's videos on their cameras' topics.

    ``run_day`` is ``yyyy-MM-dd`` (default: the latest catalogued day).  The
    camera and period slots with no file are written next to the log.
    """
    files = _files(spark, data_dir)
    catalogue = cat.video_catalogue(files, root)
    if run_day is None:
        day = _latest_catalogued_day(catalogue)
    else:
        day = _dt.date.fromisoformat(run_day).strftime("%d-%m-%Y")
    messages = mf.build_manifest(cat.day_videos(catalogue, day, periods))
    out = run_folder(spark, "ingest")
    publish(messages, log or TableLog(f"{out}/log"))
    overwrite_parquet(cat.missing_slots(files, root, day, periods), gaps_root or f"{out}/missing_slots")
    return messages.drop("value")


def backfill_manifest(spark: SparkSession, data_dir: str, periods=DEFAULT_PERIODS,
                      root: str = DEFAULT_FOOTAGE_ROOT, log=None) -> DataFrame:
    """Announce every catalogued video of the given periods, all days at once."""
    catalogue = cat.video_catalogue(_files(spark, data_dir), root)
    messages = mf.build_manifest(catalogue.filter(F.col("period").isin(list(periods))))
    publish(messages, log or TableLog(run_folder(spark, "backfill") + "/log"))
    return messages.drop("value")


# ------------------------------------------------------------------- footage

def _pending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pending videos: ``video_path`` and ``path``, their file in the footage table."""
    pending = mf.pending_videos(mf.parse_manifest(read_messages(spark, _log(data_dir))))
    paths = pending.select("video_path").where("video_path IS NOT NULL").distinct()
    return paths.withColumn("path", F.concat(F.lit("file:"), "video_path"))


def extract_video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame of every pending video, numbered from 0: video_path, frame_id, width, height, pixels."""
    wanted = broadcast_if_small(_pending_paths(spark, data_dir).select("path"))
    frames = clips.clip_frames(read_table(spark, data_dir, "footage").join(wanted, "path", "left_semi"))
    return frames.select(F.substring("path", len("file:") + 1, 2**31 - 1).alias("video_path"), "frame_id", "width", "height", "pixels")


def video_read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pending video was complete, cut, unreadable or missing, and its frames.

    Logs a warning for every video that gave no frames.
    """
    pending = _pending_paths(spark, data_dir)
    footage = read_table(spark, data_dir, "footage").join(broadcast_if_small(pending.select("path")), "path", "left_semi")
    found = pending.join(clips.read_outcomes(footage), "path", "left").select(
        "video_path", F.coalesce("status", F.lit("missing")).alias("status"), F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"))
    found = materialize(found, "read_outcomes")
    for row in found.where("frames = 0").toLocalIterator():
        log.warning("no frames in %s: %s", row.video_path, row.status)
    return found


def _footage_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """``video_id, content`` of every catalogued video whose file is in the footage table."""
    catalogue = cat.video_catalogue(_files(spark, data_dir), DEFAULT_FOOTAGE_ROOT).select("video_id", "path")
    return read_table(spark, data_dir, "footage").join(broadcast_if_small(catalogue), "path").select("video_id", "content")


def resize_frames(spark: SparkSession, data_dir: str, size: tuple[int, int] = vision.DEFAULT_SIZE) -> DataFrame:
    """Every frame of the catalogued videos, stretched to the detector's input size."""
    return vision.extract_frames(_footage_videos(spark, data_dir), clips.decode_clip, size)


def detect_objects(spark: SparkSession, data_dir: str, model_factory=RegionDetector) -> DataFrame:
    """Raw boxes per frame of the catalogued videos, from the given detector in batches of 16 frames."""
    return vision.detect_objects(_footage_videos(spark, data_dir), clips.decode_clip, model_factory)


def preprocess_pending_videos(spark: SparkSession, data_dir: str, model_factory=RegionDetector, out_root: str | None = None,
                              run_ts: _dt.datetime | None = None) -> DataFrame:
    """Detect and track objects in every announced video; return the stored detections with motion."""
    from roadwatch.plans import daily

    root = out_root or run_folder(spark, "preprocess")
    done = daily.preprocess_pending_videos(
        spark, read_messages(spark, _log(data_dir)), read_table(spark, data_dir, "classes"), clips.decode_clip, model_factory,
        f"{root}/detections", f"{root}/metadata", run_ts or _now(), footage=read_table(spark, data_dir, "footage"))
    return done.stored if done else spark.createDataFrame([], STORED_DETECTIONS_SCHEMA)


def daily_footage_run(spark: SparkSession, data_dir: str, day: str | None = None, model_factory=RegionDetector,
                      out_root: str | None = None, run_ts: _dt.datetime | None = None, allow_failed: bool = True) -> DataFrame:
    """One day end to end, by default the latest catalogued one; return the summary rows appended.

    The day's videos are announced to a log below ``out_root`` and worked off together with
    those that the manifest log already announces.  A failed validation is logged; unless
    ``allow_failed``, it also stops the summary.
    """
    from roadwatch.plans import daily

    files = _files(spark, data_dir)
    root = out_root or run_folder(spark, "daily_run")
    day = day or store.latest_day(cat.video_catalogue(files, DEFAULT_FOOTAGE_ROOT))
    return daily.daily_footage_run(
        spark, files, DEFAULT_FOOTAGE_ROOT, TableLog(f"{root}/log"), read_table(spark, data_dir, "classes"), clips.decode_clip,
        model_factory, root, day, run_ts or _now(), allow_failed, read_messages(spark, _log(data_dir)), read_table(spark, data_dir, "footage"))


def camera_picture_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest freeze and the darkest frame of every readable video."""
    return clips.picture_faults(read_table(spark, data_dir, "footage"))


# ---------------------------------------------------------------- streaming

def follow_manifest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Follow the camera topics until caught up; return every message emitted."""
    from roadwatch.sources.message_log import stream_messages
    from roadwatch.streaming import manifest_stream as ms

    root = root or run_folder(spark, "manifest_stream")
    q = ms.follow_manifest(stream_messages(spark, _log(data_dir)), f"{root}/messages", f"{root}/checkpoint")
    q.awaitTermination()
    return ms.read_output(spark, f"{root}/messages")


def stream_pending_videos(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Incrementally list ready videos, each once; return those emitted."""
    from roadwatch.sources.message_log import stream_messages
    from roadwatch.streaming import manifest_stream as ms

    root = root or run_folder(spark, "pending_stream")
    q = ms.pending_video_stream(stream_messages(spark, _log(data_dir)), f"{root}/pending", f"{root}/checkpoint")
    q.awaitTermination()
    return ms.read_output(spark, f"{root}/pending")


def streaming_traffic_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the traffic summary current as detection files arrive; return it."""
    from roadwatch.sources.files import stream_parquet
    from roadwatch.streaming import incremental as inc

    root = root or run_folder(spark, "summary_stream")
    det = stream_parquet(spark, table_path(data_dir, "detections"))
    inc.stream_traffic_summary(det, root, f"{root}/checkpoint").awaitTermination()
    return inc.read_summary(spark, root)


def stream_frame_records_to_detections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store detections with motion as frame records arrive; return the store."""
    from roadwatch.sources.files import stream_parquet
    from roadwatch.streaming import incremental as inc

    root = root or run_folder(spark, "detections_stream")
    frames = stream_parquet(spark, table_path(data_dir, "frame_records"))
    inc.stream_frame_records_to_store(frames, root, f"{root}/checkpoint").awaitTermination()
    return inc.read_detections(spark, root)


# ------------------------------------------------------------ tracking, runs

def track_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids for the raw detector boxes, ignoring any id the model gave."""
    from roadwatch.operators import tracking

    boxes = shape.normalize_raw_boxes(read_table(spark, data_dir, "raw_boxes"), read_table(spark, data_dir, "classes"))
    return tracking.track_objects(boxes)


def summarise_raw_backlog(spark: SparkSession, data_dir: str, out_root: str | None = None, sink=None,
                          run_ts: _dt.datetime | None = None) -> DataFrame:
    """Type, track, store and summarise all raw detector output in one run; return the summary rows.

    Writes ``detections`` and ``quarantine`` below ``out_root``, and appends the summary to ``sink``.
    """
    from roadwatch.plans import backlog

    root = out_root or run_folder(spark, "backlog")
    return backlog.summarise_backlog(
        read_table(spark, data_dir, "raw_boxes"), read_table(spark, data_dir, "classes"), f"{root}/detections",
        f"{root}/quarantine", sink or ParquetTable(f"{root}/traffic_summary"), run_ts or _now())


def daily_checks_then_summary(spark: SparkSession, data_dir: str, day: str | None = None,
                              run_ts: _dt.datetime | None = None, allow_failed: bool = False,
                              out_root: str | None = None, sink=None) -> DataFrame:
    """Checks, report, then the day's summary only when validation passed."""
    from roadwatch.plans import daily

    det = _det(spark, data_dir)
    root = out_root or run_folder(spark, "daily_checks")
    return daily.daily_checks_then_summary(
        det, _day(det, day), run_ts or _now(), root,
        sink or ParquetTable(f"{root}/traffic_summary"), allow_failed,
    )


# ------------------------------------------------------------ added reports

def stale_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos announced as ready that have no stored detections yet."""
    return mf.stale_announcements(read_messages(spark, _log(data_dir)), _det(spark, data_dir))


def camera_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera, class and day: vehicles, observations, speed and change."""
    return summary.camera_daily_trend(_det(spark, data_dir))


def busiest_periods(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per day, the camera periods with the most tracks per frame."""
    return summary.busiest_periods(_det(spark, data_dir), n)
