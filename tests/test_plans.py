"""Physical-plan properties: native execution, pushdown and pruning."""

from __future__ import annotations

import pytest

from roadwatch.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

NATIVE_JOBS = [
    "explode_frame_records", "nest_boxes_into_frames", "normalize_raw_boxes", "tracked_detections",
    "track_motion", "track_profiles", "duplicate_detections", "frame_ordered_detections",
    "first_detections_per_video", "frame_zero_detections", "last_detections_per_video", "video_id_parts",
    "traffic_summary", "approx_vehicle_counts", "velocity_quantiles", "per_video_stats", "day_row_counts",
    "class_frequency", "presence_all_days", "validation_all_days", "coverage_exceptions_by_day",
    "day_cameras_and_periods", "missing_value_counts", "column_profile", "rows_with_missing_values",
    "sample_video_parts", "parse_manifest_messages", "invalid_manifest_messages", "topic_cameras",
    "manifest_camera_mismatches", "manifest_message_counts", "video_catalogue", "camera_coverage_gaps",
    "unprocessed_videos", "stale_announcements", "camera_daily_trend", "busiest_periods",
    "check_day_presence", "validate_day_detections", "read_day_detections",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_native_jobs(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_summary_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(jobs.traffic_summary(spark, sf0001))
    assert "PushedFilters: [In(period, [09:00_10:00,10:00_11:00]), IsNotNull(track_id)" in plan
    assert "timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_summary_shuffles_tracks_and_words_of_frames(spark, sf0001):
    plan = _plan(jobs.traffic_summary(spark, sf0001))
    # Neither one row per frame and group is shuffled, nor are a whole scan's rows sorted in one task.
    assert "Expand" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_top_n_previews_limit_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.first_detections_per_video(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_read_filters_at_the_scan(spark, sf0001):
    df = jobs.read_day_detections(spark, sf0001)
    assert "PushedFilters: [IsNotNull(date), EqualTo(date," in _plan(df)
