"""Fixed schemas of the footage pipeline's tables and messages."""

from pyspark.sql import types as T

# Fields of one manifest message, in the order they are sent.
MANIFEST_FIELDS = ["video_path", "period", "camera", "date", "timestamp", "status"]

MANIFEST_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MANIFEST_FIELDS])

# Work-list columns: one pending video.
PENDING_COLUMNS = ["video_path", "period", "camera", "date"]

# Status a message carries when its video is ready for the detector.
READY_STATUS = "ready_for_processing"

# Default expected cameras and periods of a day.
DEFAULT_CAMERAS = ("camera1", "camera2")
DEFAULT_PERIODS = ("09:00_10:00", "10:00_11:00")

# Text layout of dates inside data and in folder names.
DATE_FORMAT = "dd-MM-yyyy"

BOX_STRUCT = T.StructType([
    T.StructField("x_min", T.FloatType(), True),
    T.StructField("y_min", T.FloatType(), True),
    T.StructField("x_max", T.FloatType(), True),
    T.StructField("y_max", T.FloatType(), True),
    T.StructField("track_id", T.FloatType(), True),
    T.StructField("conf", T.FloatType(), True),
    T.StructField("class_name", T.StringType(), True),
])

FRAME_RECORD_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("frame_id", T.IntegerType(), True),
    T.StructField("detections", T.ArrayType(BOX_STRUCT, True), True),
])

# Detections as the detector stores them (track_id still float).
DETECTION_COLUMNS = [
    "video_id", "timestamp", "frame_id", "x_min", "y_min", "x_max", "y_max",
    "track_id", "confiance", "class_name",
]
PARTITION_COLUMNS = ["date", "camera", "period"]

RAW_DETECTIONS_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("frame_id", T.IntegerType(), True),
    T.StructField("x_min", T.FloatType(), True),
    T.StructField("y_min", T.FloatType(), True),
    T.StructField("x_max", T.FloatType(), True),
    T.StructField("y_max", T.FloatType(), True),
    T.StructField("track_id", T.FloatType(), True),
    T.StructField("confiance", T.FloatType(), True),
    T.StructField("class_name", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("camera", T.StringType(), True),
    T.StructField("period", T.StringType(), True),
])

MOTION_COLUMNS = ["x_delta", "y_delta", "x_velocity", "y_velocity"]

# Stored detections with motion: track ids are whole numbers.
STORED_DETECTIONS_SCHEMA = T.StructType(
    [
        (T.StructField("track_id", T.LongType(), True) if f.name == "track_id" else f)
        for f in RAW_DETECTIONS_SCHEMA.fields
        if f.name not in PARTITION_COLUMNS
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in MOTION_COLUMNS]
    + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# The schema the day validator expects: a day's detections read from inside
# the date folder, without motion columns (name and type only).
VALIDATED_DAY_SCHEMA = _fields([
    ("video_id", T.StringType()), ("timestamp", T.StringType()), ("frame_id", T.IntegerType()),
    ("x_min", T.FloatType()), ("y_min", T.FloatType()), ("x_max", T.FloatType()),
    ("y_max", T.FloatType()), ("track_id", T.FloatType()), ("confiance", T.FloatType()),
    ("class_name", T.StringType()), ("camera", T.StringType()), ("period", T.StringType()),
])

# The day schema including the motion columns, as written by preprocessing.
MOTION_DAY_SCHEMA = _fields([
    ("video_id", T.StringType()), ("timestamp", T.StringType()), ("frame_id", T.IntegerType()),
    ("x_min", T.FloatType()), ("y_min", T.FloatType()), ("x_max", T.FloatType()),
    ("y_max", T.FloatType()), ("track_id", T.FloatType()), ("confiance", T.FloatType()),
    ("class_name", T.StringType()),
    ("x_delta", T.DoubleType()), ("y_delta", T.DoubleType()),
    ("x_velocity", T.DoubleType()), ("y_velocity", T.DoubleType()),
    ("camera", T.StringType()), ("period", T.StringType()),
])

SUMMARY_KEYS = ["date", "camera", "period", "class_name"]

SUMMARY_SCHEMA = _fields([
    ("date", T.StringType()), ("camera", T.StringType()), ("period", T.StringType()),
    ("class_name", T.StringType()), ("vehicle_count", T.LongType()),
    ("avg_x_velocity", T.DoubleType()), ("avg_y_velocity", T.DoubleType()),
    ("frame_count", T.LongType()), ("density_score", T.DoubleType()),
    ("congestion_score", T.DoubleType()), ("timestamp", T.TimestampType()),
])

# The message-log table: Kafka's record layout.
MESSAGE_LOG_SCHEMA = _fields([
    ("topic", T.StringType()), ("partition", T.IntegerType()), ("offset", T.LongType()),
    ("timestamp", T.TimestampType()), ("timestamp_type", T.IntegerType()),
    ("key", T.BinaryType()), ("value", T.BinaryType()),
])
