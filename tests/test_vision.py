"""Distributed decoding and detection with a made-up decoder and detector.

The clips are synthetic: bright rectangles on black frames, written as
``.npy`` files; one file is deliberately damaged.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from roadwatch.plans import jobs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAMES = 37


def make_clip(shift: int) -> np.ndarray:
    clip = np.zeros((FRAMES, 60, 80, 3), dtype=np.uint8)
    for f in range(FRAMES):
        if f == 10:
            continue
        x = (shift + f) % 60
        clip[f, 10:20, x:x + 10] = 200
    return clip


class Detector:
    def __call__(self, frames):
        out = []
        for fr in frames:
            ys, xs = np.nonzero(fr.max(axis=2) > 100)
            if len(ys) == 0:
                out.append(np.zeros((0, 6), dtype=np.float32))
            else:
                out.append(np.array([[xs.min(), ys.min(), xs.max() + 1, ys.max() + 1, 0.9, 2]], dtype=np.float32))
        return out


def make_detector():
    return Detector()


@pytest.fixture()
def videos(spark, scratch):
    rows = []
    for i in range(3):
        p = os.path.join(scratch, f"clip{i}.npy")
        np.save(p, make_clip(5 * i))
        rows.append((f"cam{i}_01-01-2026_09:00_10:00", p))
    bad = os.path.join(scratch, "damaged.npy")
    with open(bad, "wb") as fh:
        fh.write(b"not a clip")
    rows.append(("cam9_01-01-2026_09:00_10:00", bad))
    return spark.createDataFrame(rows, "video_id string, path string")


def test_footage_jobs_read_stored_clips(spark, sf0001):
    frames = jobs.resize_frames(spark, sf0001, (24, 32))
    clips = spark.read.parquet(f"{sf0001}/footage.parquet").where("path like '%.mp4'")
    sizes = {(r["height"], r["width"]) for r in frames.select("height", "width").distinct().collect()}
    assert sizes == {(24, 32)} and frames.select("video_id").distinct().count() <= clips.count()
    boxes = jobs.detect_objects(spark, sf0001)
    assert boxes.count() > 0 and boxes.join(frames, ["video_id", "frame_id"], "left_anti").isEmpty()
    stored = jobs.preprocess_pending_videos(spark, sf0001)
    assert stored.columns[:3] == ["video_id", "timestamp", "frame_id"] and not stored.isEmpty()
    assert jobs.daily_footage_run(spark, sf0001, allow_failed=True).columns[:4] == ["date", "camera", "period", "class_name"]
