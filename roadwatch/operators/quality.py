"""Data-quality checks of stored detections.

Each check is one aggregation over the rows it needs (no repeated scans), and
returns a small DataFrame.  Wrappers in :mod:`roadwatch.plans.daily` turn a
failed result into an exception where a run must stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.columns import is_missing, is_tracked, split_video_id
from roadwatch.operators._util import dtype_name
from roadwatch.schemas import DEFAULT_CAMERAS, DEFAULT_PERIODS, MOTION_DAY_SCHEMA, VALIDATED_DAY_SCHEMA

_FLOATING = (T.FloatType, T.DoubleType)

# Validation rules in the order they are applied.
RULES = [
    "non_empty", "schema", "cameras", "periods",
    "track_id_missing", "class_name_missing", "camera_missing", "period_missing",
]


class ValidationFailed(RuntimeError):
    """Raised when a day's detections break a validation rule."""


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _FLOATING)


def _missing(df: DataFrame, c: str):
    return is_missing(F.col(c), _is_float(df, c))


def _lits(values):
    return F.array(*[F.lit(v) for v in values])


def _presence_columns():
    cams = F.array_sort(F.collect_set("camera"))
    pers = F.array_sort(F.collect_set("period"))
    return [
        F.count(F.lit(1)).alias("rows"),
        cams.alias("cameras"),
        pers.alias("periods"),
    ]


def _presence_status(df: DataFrame, cameras, periods) -> DataFrame:
    missing_c = F.array_sort(F.array_except(_lits(cameras), F.col("cameras")))
    missing_p = F.array_sort(F.array_except(_lits(periods), F.col("periods")))
    return (
        df.withColumn("missing_cameras", missing_c)
        .withColumn("missing_periods", missing_p)
        .withColumn(
            "status",
            F.when((F.size("missing_cameras") > 0) | (F.size("missing_periods") > 0), F.lit("partial"))
            .otherwise(F.lit("success")),
        )
    )


def presence_by_day(det: DataFrame, cameras=DEFAULT_CAMERAS, periods=DEFAULT_PERIODS) -> DataFrame:
    """Presence status of every stored day: rows, values present and missing.

    Distinct cameras and periods are collected per day with partial
    aggregation; a day holds few distinct values whatever its row count.
    """
    agg = det.groupBy("date").agg(*_presence_columns())
    return _presence_status(agg, cameras, periods).select(
        "date", "status", "rows", "cameras", "periods", "missing_cameras", "missing_periods"
    )


def presence(day_rows: DataFrame, cameras=DEFAULT_CAMERAS, periods=DEFAULT_PERIODS) -> DataFrame:
    """Presence status of one day's rows (one row)."""
    agg = day_rows.agg(*_presence_columns())
    return _presence_status(agg, cameras, periods).select(
        "status", "rows", "cameras", "periods", "missing_cameras", "missing_periods"
    )


def schema_differences(actual: T.StructType, expected: T.StructType = MOTION_DAY_SCHEMA) -> list[tuple]:
    """Positions where column name or type differ: ``(position, expected, actual)``."""
    out = []
    n = max(len(actual.fields), len(expected.fields))
    for i in range(n):
        a = actual.fields[i] if i < len(actual.fields) else None
        e = expected.fields[i] if i < len(expected.fields) else None
        a_txt = None if a is None else f"{a.name} {dtype_name(a.dataType)}"
        e_txt = None if e is None else f"{e.name} {dtype_name(e.dataType)}"
        if a_txt != e_txt:
            out.append((i + 1, e_txt, a_txt))
    return out


def schema_differences_frame(spark: SparkSession, det: DataFrame,
                             expected: T.StructType = MOTION_DAY_SCHEMA) -> DataFrame:
    """:func:`schema_differences` of a table without its ``date`` column."""
    actual = T.StructType([f for f in det.schema.fields if f.name != "date"])
    rows = schema_differences(actual, expected)
    return spark.createDataFrame(rows, "position int, expected string, actual string")


def schema_violations(actual: T.StructType, expected: T.StructType = VALIDATED_DAY_SCHEMA) -> int:
    """Positions where name or type differ, plus the difference in column counts."""
    common = min(len(actual.fields), len(expected.fields))
    diff = sum(
        1 for a, e in zip(actual.fields[:common], expected.fields[:common])
        if a.name != e.name or a.dataType != e.dataType
    )
    return diff + abs(len(actual.fields) - len(expected.fields))


def _outside(c: str, allowed):
    """Distinct values of ``c`` outside ``allowed``, a null value counted once."""
    col = F.col(c)
    return (
        F.count_distinct(F.when(~col.isin(list(allowed)), col))
        + F.max(F.when(col.isNull(), 1).otherwise(0))
    )


def _rule_columns(det: DataFrame, cameras, periods):
    return [
        F.count(F.lit(1)).alias("_rows"),
        _outside("camera", cameras).alias("cameras"),
        _outside("period", periods).alias("periods"),
        F.count_if(~is_tracked("track_id")).alias("track_id_missing"),
        F.count_if(_missing(det, "class_name")).alias("class_name_missing"),
        F.count_if(_missing(det, "camera")).alias("camera_missing"),
        F.count_if(_missing(det, "period")).alias("period_missing"),
    ]


def _rules_long(agg: DataFrame, schema_bad: int, keys) -> DataFrame:
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    values = [
        F.when(rows == 0, 1).otherwise(0).cast("bigint"),
        F.lit(schema_bad).cast("bigint"),
        *[F.coalesce(F.col(r), F.lit(0)).cast("bigint") for r in RULES[2:]],
    ]
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(r).alias("rule"), v.alias("violations"))
        for i, (r, v) in enumerate(zip(RULES, values))
    ])
    return agg.select(*keys, F.inline(entries)).withColumn("passed", F.col("violations") == 0)


def validation_by_day(det: DataFrame, cameras=DEFAULT_CAMERAS, periods=DEFAULT_PERIODS,
                      expected: T.StructType = VALIDATED_DAY_SCHEMA) -> DataFrame:
    """Every validation rule for every stored day: ``(date, step, rule, violations, passed)``."""
    actual = T.StructType([f for f in det.schema.fields if f.name != "date"])
    agg = det.groupBy("date").agg(*_rule_columns(det, cameras, periods))
    return _rules_long(agg, schema_violations(actual, expected), ["date"])


def validate(day_rows: DataFrame, cameras=DEFAULT_CAMERAS, periods=DEFAULT_PERIODS,
             expected: T.StructType = VALIDATED_DAY_SCHEMA) -> DataFrame:
    """Rule results for one day's rows (all columns but ``date``)."""
    actual = T.StructType([f for f in day_rows.schema.fields if f.name != "date"])
    agg = day_rows.agg(*_rule_columns(day_rows, cameras, periods))
    return _rules_long(agg, schema_violations(actual, expected), [])


def first_failure(results: DataFrame) -> str | None:
    """The first failed rule of a validation result, or None when all passed."""
    row = results.filter(~F.col("passed")).orderBy("step").select("rule", "violations").first()
    return None if row is None else f"{row['rule']} ({row['violations']} violations)"


def missing_value_counts(det: DataFrame, columns=("track_id", "class_name", "camera", "period")) -> DataFrame:
    """Per day, rows where each required column is missing (NaN counts for floats)."""
    agg = det.groupBy("date").agg(
        *[F.count_if(_missing(det, c)).alias(c) for c in columns]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in columns])
    return agg.select("date", F.inline(entries))


def column_profile(det: DataFrame) -> DataFrame:
    """Per day and column: position, SQL type, present values and the day's rows."""
    fields = det.schema.fields
    agg = det.groupBy("date").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~_missing(det, f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
            F.lit(dtype_name(f.dataType)).alias("dtype"), F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select("date", F.inline(entries), F.col("_rows").alias("rows")).select(
        "date", "position", "column", "dtype", "non_null", "rows"
    )


def rows_with_missing_values(det: DataFrame) -> DataFrame:
    """Rows with a null in any column or a NaN in any floating column."""
    cond = F.lit(False)
    for c in det.columns:
        cond = cond | _missing(det, c)
    return det.filter(cond)


def day_cameras_and_periods(det: DataFrame) -> DataFrame:
    """Distinct ``(date, column, value)`` for the camera and period columns."""
    entries = F.array(
        F.struct(F.lit("camera").alias("column"), F.col("camera").alias("value")),
        F.struct(F.lit("period").alias("column"), F.col("period").alias("value")),
    )
    return det.select("date", F.inline(entries)).distinct()


def coverage_exceptions(det: DataFrame, cameras=DEFAULT_CAMERAS, periods=DEFAULT_PERIODS) -> DataFrame:
    """Per day: expected values that are missing and present values not allowed."""
    present = day_cameras_and_periods(det)
    expected = F.array(
        *[F.struct(F.lit("camera").alias("column"), F.lit(v).alias("value")) for v in cameras],
        *[F.struct(F.lit("period").alias("column"), F.lit(v).alias("value")) for v in periods],
    )
    slots = present.select("date").distinct().select("date", F.inline(expected))
    missing = slots.join(present, ["date", "column", "value"], "left_anti").withColumn("kind", F.lit("missing"))
    allowed = (
        (F.col("column") == "camera") & F.col("value").isin(list(cameras))
    ) | ((F.col("column") == "period") & F.col("value").isin(list(periods)))
    unexpected = present.filter(~F.coalesce(allowed, F.lit(False))).withColumn("kind", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def sample_video_parts(det: DataFrame) -> DataFrame:
    """Per day: the least video id (binary string order) and its parts."""
    s = det.groupBy("date").agg(F.min("video_id").alias("video_id"))
    p = split_video_id("video_id")
    return s.select(
        "date", "video_id", p["camera"].alias("camera"), p["date"].alias("date_part"),
        p["period_start"].alias("period_start"), p["period_end"].alias("period_end"),
    )


# Columns that put a report's lines in order.
REPORT_ORDER = ["section_no", "place", "video_id", "frame_id", "track_id", "x_min", "y_min", "x_max", "y_max"]


def quality_report(day_rows: DataFrame) -> DataFrame:
    """The day's human-readable report, one row per line.

    Sections: column profile, rows with missing values (their count and every such
    row, in video and frame order), class shares and the parts of a sample video id.
    The lines are in order when sorted by :data:`REPORT_ORDER`; they carry no global
    numbers, so any number of bad rows stays spread over the tasks.
    """
    from roadwatch.operators.summary import class_frequency

    def lines(df: DataFrame, section: int, place, line) -> DataFrame:
        return df.select(F.lit(section).alias("section_no"), place.cast("long").alias("place"), line.alias("line"),
                         *(F.col(c) if section == 2 and c in df.columns else F.lit(None).cast(kinds[c]).alias(c) for c in keys))

    keys = REPORT_ORDER[2:]
    kinds = {c: day_rows.schema[c].dataType for c in keys}
    first = F.lit(0)
    profile = lines(column_profile(day_rows), 1, F.col("position"), F.format_string(
        "%2d  %-12s %-8s non-null %d of %d", "position", "column", "dtype", "non_null", "rows"))
    bad = rows_with_missing_values(day_rows)
    total = lines(bad.agg(F.count(F.lit(1)).alias("n")), 2, first, F.format_string("rows with missing values: %d", "n"))
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in day_rows.columns]
    shown = lines(bad, 2, F.lit(1), F.concat_ws(" | ", *cols))
    shares = lines(class_frequency(day_rows), 3, -F.col("rows"), F.format_string("%-12s %8d  %.4f", "class_name", "rows", "proportion"))
    sample = lines(sample_video_parts(day_rows), 4, first, F.format_string(
        "sample video %s: camera=%s date=%s start=%s end=%s", "video_id", "camera", "date_part", "period_start", "period_end"))
    titles = [(1, "== column profile =="), (2, "== rows with missing values =="), (3, "== class shares =="), (4, "== sample video id ==")]
    headers = [lines(day_rows.sparkSession.range(1), n, F.lit(-(2**62)), F.lit(title)) for n, title in titles]
    report = profile
    for part in (*headers, total, shown, shares, sample):
        report = report.unionByName(part)
    names = F.element_at(_lits(["profile", "missing", "classes", "sample"]), F.col("section_no"))
    return report.select(names.alias("section"), "line", *REPORT_ORDER)
