"""Laws the shaping and summary operators obey, on random small inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadwatch.operators import detections as shape
from roadwatch.operators import summary
from roadwatch.schemas import RAW_DETECTIONS_SCHEMA
from tests.compare import spark_rows

# Rows generated here are made up for the tests.
coord = st.sampled_from([0.0, 0.25, 10.5, 100.0, 479.75])
row = st.tuples(
    st.sampled_from(["camera1_01-01-2026_09:00_10:00", "north_gate_2_01-01-2026_10:00_11:00"]),
    st.sampled_from(["2026-01-01T09:00:00.000000", "2026-01-01T09:00:01.000000"]),
    st.integers(0, 6), coord, coord, coord, coord,
    st.sampled_from([1.0, 2.0, None, float("nan")]),
    st.sampled_from([0.5, float("nan"), None]),
    st.sampled_from(["car", "bus", None]),
)


def _frame(spark, rows):
    full = []
    for vid, ts, f, a, b, c, d, t, conf, cls in rows:
        cam, day, p0, p1 = vid.rsplit("_", 3)
        full.append((vid, ts, f, a, b, c, d, t, conf, cls, day, cam, f"{p0}_{p1}"))
    return spark.createDataFrame(full, RAW_DETECTIONS_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_exploding_nested_frames_gives_back_the_rows(spark, rows):
    det = _frame(spark, rows)
    nested = shape.nest_boxes_into_frames(det)
    flat = shape.explode_frame_records(nested.select("video_id", "timestamp", "frame_id", "detections"))
    box = ["video_id", "frame_id", "x_min", "y_min", "x_max", "y_max", "track_id", "confiance", "class_name"]
    assert spark_rows(flat.select(*box)) == spark_rows(det.select(*box))
    assert spark_rows(flat.select("camera", "date", "period").distinct()) == spark_rows(
        det.select("camera", "date", "period").distinct())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 7))
def test_summary_does_not_depend_on_partitioning(spark, rows, parts):
    det = _frame(spark, rows)
    a = summary.traffic_summary(det)
    b = summary.traffic_summary(det.repartition(parts, F.rand(7)))
    assert spark_rows(a) == spark_rows(b)
