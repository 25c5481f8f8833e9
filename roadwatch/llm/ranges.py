"""Dealing rows out by ranges of a key, so that each task sees a sorted stretch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sampled keys for each range: ranges then differ little in rows.
SAMPLED_PER_RANGE = 32


def split_points(df: DataFrame, key: str, ranges: int) -> list:
    """Up to ``ranges - 1`` sorted keys that cut the rows into about equal ranges.

    Taken from a uniform sample of ``SAMPLED_PER_RANGE * ranges`` rows, so what reaches
    the driver depends on the number of tasks and not on the data.  A frequent key
    appears several times.
    """
    sample = (
        df.where(F.col(key).isNotNull())
        .select(key, F.rand(seed=17).alias("draw")).orderBy("draw").limit(SAMPLED_PER_RANGE * ranges)
    )
    keys = sorted(row[0] for row in sample.collect())
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def range_count(df: DataFrame) -> int:
    """As many ranges as the session has shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
