"""Running a per-text Python function as one Arrow column function."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F


def text_function(make: Callable[[], Callable], returns: str, arrow: pa.DataType):
    """A column function of one or more columns that applies Python text code row by row.

    ``make()`` runs once per task and returns the function of one row's values;
    a null value arrives as ``None``.  ``returns`` and ``arrow`` are the same type
    in Spark's and Arrow's terms.  Rows travel in Arrow batches of bounded bytes.
    """

    def apply(batches: Iterator) -> Iterator[pa.Array]:
        each = make()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield pa.array([each(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], arrow)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply(batches)

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return apply(batches)

    # The hints above are text in this module; Spark reads them as types.
    one.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    several.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    single, multiple = F.arrow_udf(one, returns), F.arrow_udf(several, returns)
    return lambda *columns: single(*columns) if len(columns) == 1 else multiple(*columns)


def batch_function(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str):
    """A column function of one column that works on whole Arrow arrays.

    ``make()`` runs once per task and returns the function of one batch.  Spark does not
    repeat the function where several columns are made from its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make(), batches)

    # The hints above are text in this module; Spark reads them as types.
    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returns).asNondeterministic()
