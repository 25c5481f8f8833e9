"""Column helpers: native Spark expressions used across the operators."""

from roadwatch.functions.columns import (
    box_centre,
    camera_topic,
    congestion_score,
    date_label,
    density_score,
    is_missing,
    is_tracked,
    manifest_json,
    period_start,
    safe_track_id,
    split_video_id,
    topic_camera,
    velocity,
    video_id,
    video_id_keys,
)
