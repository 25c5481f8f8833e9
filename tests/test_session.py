"""Tables written between the steps of a job."""

from __future__ import annotations

import time

from roadwatch.session import discard, materialize


def test_written_step_leaves_no_shuffle_files(spark):
    def files() -> int:
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before, table = files(), materialize(spark.range(1000).repartition(7, "id"), "test")
    deadline = time.monotonic() + 20
    while files() > before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert files() <= before
    assert table.count() == 1000
    discard(table)
