"""Scalar Column expressions.

All helpers return native :class:`pyspark.sql.Column` expressions so that they
stay inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schemas import MANIFEST_FIELDS

# Divisor that turns a per-observation displacement into the stored velocity.
DEFAULT_VELOCITY_DIVISOR = 30.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_tracked(track_id="track_id") -> Column:
    """True when a detection belongs to a track: its id is neither null nor NaN."""
    c = _col(track_id)
    return c.isNotNull() & ~F.isnan(c)


def safe_track_id(track_id="track_id") -> Column:
    """A float track id as a whole number; null for untracked (null or NaN) ids."""
    c = _col(track_id)
    return F.when(is_tracked(c), c.cast("bigint")).cast("bigint")


def is_missing(c, floating: bool = False) -> Column:
    """Null, or NaN for floating-point columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def box_centre(lo="x_min", hi="x_max") -> Column:
    """Centre of a box along one axis, computed in double precision."""
    return (_col(lo).cast("double") + _col(hi).cast("double")) / F.lit(2.0)


def velocity(delta, divisor: float = DEFAULT_VELOCITY_DIVISOR) -> Column:
    """Displacement per observation divided by the configured frame divisor."""
    return _col(delta) / F.lit(float(divisor))


def density_score(vehicle_count="vehicle_count", frame_count="frame_count") -> Column:
    """Distinct tracks per frame in which the class appears."""
    return F.try_divide(_col(vehicle_count).cast("double"), _col(frame_count).cast("double"))


def congestion_score(vehicle_count="vehicle_count", avg_x_velocity="avg_x_velocity") -> Column:
    """Vehicle count over the signed mean horizontal velocity; null when that mean is 0."""
    return F.try_divide(_col(vehicle_count).cast("double"), _col(avg_x_velocity))


def video_id(camera="camera", date="date", period="period") -> Column:
    """`<camera>_<date>_<period>`."""
    return F.concat_ws("_", _col(camera), _col(date), _col(period))


def split_video_id(vid="video_id") -> Column:
    """Split a video id from the right into camera, date, period start and end.

    Splitting from the right keeps underscores inside camera names.  With
    fewer than four tokens the missing leading parts are null.
    """
    tokens = F.split(_col(vid), "_", -1)
    n = F.size(tokens)
    camera = F.when(n >= 4, F.array_join(F.slice(tokens, F.lit(1), n - 3), "_"))
    return F.struct(
        camera.alias("camera"),
        F.when(n >= 3, F.element_at(tokens, -3)).alias("date"),
        F.when(n >= 2, F.element_at(tokens, -2)).alias("period_start"),
        F.when(n >= 1, F.element_at(tokens, -1)).alias("period_end"),
    )


def video_id_keys(vid="video_id") -> list[Column]:
    """camera, date and period (`HH:mm_HH:mm`) parsed from a video id."""
    parts = split_video_id(vid)
    period = F.when(
        parts["period_start"].isNotNull(),
        F.concat_ws("_", parts["period_start"], parts["period_end"]),
    )
    return [parts["camera"].alias("camera"), parts["date"].alias("date"), period.alias("period")]


def camera_topic(camera="camera") -> Column:
    """The message topic of a camera: its name followed by `_data`."""
    return F.concat(_col(camera), F.lit("_data"))


def topic_camera(topic="topic") -> Column:
    """The camera a topic names: the topic with one trailing `_data` removed."""
    return F.regexp_replace(_col(topic), "_data$", "")


def period_start(date="date", period="period") -> Column:
    """`<date> <HH:mm>` where the time is the period's text before `_`."""
    return F.concat_ws(" ", _col(date), F.substring_index(_col(period), "_", 1))


def date_label(iso_date) -> Column:
    """A `yyyy-MM-dd` date (text or date) shown as `dd-MM-yyyy`."""
    return F.date_format(F.to_date(_col(iso_date)), "dd-MM-yyyy")


def manifest_json(prefix: str | None = None) -> Column:
    """Encode the six manifest fields of a row as one JSON object text."""
    cols = [(_col(f"{prefix}.{f}") if prefix else F.col(f)).alias(f) for f in MANIFEST_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
