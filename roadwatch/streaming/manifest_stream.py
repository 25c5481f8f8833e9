"""Following the camera topics as a stream.

Decoding is the batch decoder applied to a streaming DataFrame.  Output goes
to a Parquet file sink, whose commit log and the checkpoint together give
exactly-once output: a restart emits only messages not emitted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import manifest as mf


def _run(df: DataFrame, output: str, checkpoint: str, available_now: bool, name: str | None):
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def follow_manifest(messages: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True, name: str | None = None):
    """Start a stream writing every message with its decoded fields to ``output``.

    ``messages`` is a streaming read of the camera topics.  Returns the
    running :class:`StreamingQuery`.
    """
    return _run(mf.parse_manifest_with_time(messages), output, checkpoint, available_now, name)


def pending_video_stream(messages: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, name: str | None = None):
    """Start a stream writing each newly announced ready video once.

    Seen videos are kept in the checkpoint's state store (one key per video,
    no event-time cut-off, so late announcements still count once).
    """
    return _run(mf.pending_videos(mf.parse_manifest(messages)), output, checkpoint, available_now, name)


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """What a file-sink stream has committed so far."""
    return spark.read.parquet(output)
