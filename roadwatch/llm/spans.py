"""Text digests of marked spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_text(spans: Column, *order: str) -> Column:
    """``kind:start:end`` of every span, comma-joined, sorted by the named fields."""
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            *(s[name].alias(f"key_{i}") for i, name in enumerate(order)),
            F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("said"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["said"]), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
