"""Traffic minute by minute, and summaries of days that gained detections, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from roadwatch.operators import journeys, summary
from tests.compare import spark_rows

GROUPS = ["date", "camera", "period", "class_name"]


def _by_minute(rows, rates) -> Counter:
    tracks, groups = {}, {}
    for r in rows:
        if r.track_id is not None and not math.isnan(r.track_id):
            key = r.video_id, int(r.track_id)
            tracks.setdefault(key, []).append(r.frame_id)
            groups.setdefault(key, set()).add(tuple(r[g] for g in GROUPS))
    seen, entered = Counter(), Counter()
    for key, frames in tracks.items():
        rate = rates.get(key[0], Fraction(30))
        first, last = (math.floor(f / (60 * rate)) for f in (min(frames), max(frames)))
        for group in groups[key]:
            entered[(*group, first)] += 1
            seen.update((*group, minute) for minute in range(first, last + 1))
    return Counter({(*k, n, entered[k]): 1 for k, n in seen.items()})


def test_traffic_by_minute_equals_brute_force(spark, sf0001):
    rng = random.Random(8)
    det = spark.read.parquet(f"{sf0001}/detections.parquet")
    # Stretched frame numbers make tracks last minutes; one class is missing and some rows repeat.
    det = det.withColumn("frame_id", F.col("frame_id") * 97).withColumn(
        "class_name", F.when(F.col("class_name") != "truck", F.col("class_name")))
    det = det.union(det.limit(50))
    videos = sorted(r[0] for r in det.select("video_id").distinct().collect())
    rates = {v: rng.choice([Fraction(25), Fraction(30000, 1001), Fraction(97, 60)]) for v in videos[::2]}
    table = spark.createDataFrame([(v, r.numerator, r.denominator) for v, r in rates.items()], "video_id string, frames long, seconds long")
    found = journeys.traffic_by_minute(det, table)
    assert found.columns == [*GROUPS, "minute", "vehicles", "entered"]
    assert spark_rows(found) == _by_minute(det.collect(), rates)
    assert journeys.traffic_by_minute(det.limit(0), table).count() == 0


def test_late_days_are_found_without_sorting_detections(spark):
    det = spark.createDataFrame([("01-03-2026", "2026-03-01T10:00:00"), ("02-03-2026", "2026-03-02T10:00:00"), ("02-03-2026", None)], "date string, timestamp string")
    runs = spark.createDataFrame([("01-03-2026", dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc))], "date string, timestamp timestamp")
    late = summary.late_dates(det, runs)
    assert [r.date for r in late.collect()] == ["02-03-2026"]
    assert "Sort" not in late._jdf.queryExecution().executedPlan().toString()
