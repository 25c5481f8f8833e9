"""Presence, validation and report checks on small dirty variants."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import quality
from roadwatch.plans import jobs
from roadwatch.schemas import RAW_DETECTIONS_SCHEMA

DAY = "19-05-2025"


# Detection rows below are made up for the tests.
def _row(camera="camera1", period="09:00_10:00", track=1.0, cls="car", conf=0.9, frame=0, date=DAY):
    vid = f"{camera}_{date}_{period}"
    return (vid, "t", frame, 1.0, 2.0, 11.0, 12.0, track, conf, cls, date, camera, period)


def _df(spark, rows):
    return spark.createDataFrame(rows, RAW_DETECTIONS_SCHEMA)


def _full(spark):
    rows = [_row(c, p, frame=f) for c in ("camera1", "camera2") for p in ("09:00_10:00", "10:00_11:00")
            for f in range(3)]
    return _df(spark, rows)


def _rules(df):
    return {r.rule: r.violations for r in quality.validate(df.drop("date")).collect()}


def test_clean_day_succeeds(spark):
    det = _full(spark)
    p = quality.presence(det).first()
    assert (p.status, p.rows, p.missing_cameras, p.missing_periods) == ("success", 12, [], [])
    assert all(v == 0 for v in _rules(det).values())


def test_missing_camera_is_partial_but_valid(spark):
    det = _full(spark).filter(F.col("camera") != "camera2")
    p = quality.presence(det).first()
    assert p.status == "partial" and p.missing_cameras == ["camera2"]
    assert all(v == 0 for v in _rules(det).values())


def test_diagonal_videos_count_as_success(spark):
    det = _df(spark, [_row("camera1", "09:00_10:00"), _row("camera2", "10:00_11:00")])
    assert quality.presence(det).first().status == "success"


def test_extra_camera_and_period_fail_validation(spark):
    det = _full(spark).union(_df(spark, [_row("camera3"), _row(period="11:00_12:00"), _row(camera=None)]))
    r = _rules(det)
    assert r["cameras"] == 2 and r["periods"] == 1 and r["camera_missing"] == 1
    assert quality.presence(det).first().status == "success"


def test_missing_values_fail_but_nan_confidence_passes(spark):
    det = _full(spark).union(_df(spark, [_row(track=None), _row(track=float("nan")), _row(cls=None),
                                         _row(conf=float("nan"))]))
    r = _rules(det)
    assert r["track_id_missing"] == 2 and r["class_name_missing"] == 1
    assert quality.rows_with_missing_values(det).count() == 4


def test_schema_rule_counts_positions_and_length(spark):
    det = _full(spark).drop("timestamp").withColumn("extra", F.lit(1))
    assert _rules(det)["schema"] > 0
    diffs = quality.schema_differences_frame(spark, _full(spark)).collect()
    assert [d.position for d in diffs][:1] == [11]


def test_class_shares_sum_to_one(spark, sf0001):
    from roadwatch.operators.summary import class_frequency

    det = spark.read.parquet(f"{sf0001}/detections.parquet")
    sums = class_frequency(det).groupBy("date").agg(F.sum("proportion").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)


def test_report_lists_every_row_with_a_missing_value(spark, scratch):
    bad = [_row(track=None, frame=i) for i in range(70)]
    report = quality.quality_report(_full(spark).union(_df(spark, bad)))
    lines = [r.line for r in report.orderBy(*quality.REPORT_ORDER, "line").collect()]
    start = lines.index("rows with missing values: 70") + 1
    assert [int(line.split(" | ")[2]) for line in lines[start : start + 70]] == list(range(70))
    assert lines[start + 70] == "== class shares =="


def test_run_time_does_not_depend_on_the_local_zone(spark, sf0001, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = jobs.aggregate_day_traffic(spark, sf0001).select(F.unix_timestamp("timestamp").alias("t")).first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(stamped - time.time()) < 600
