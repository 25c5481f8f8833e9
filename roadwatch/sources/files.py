"""File-system helpers (through Hadoop's FileSystem, so any URI scheme works)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The qualified paths of the folders directly below ``path``, sorted."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().toString() for f in fs.listStatus(p) if f.isDirectory())


def stream_parquet(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet at ``path``: a folder whose new files are
    picked up as they arrive, or a single file (read as a one-file folder)."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (as listings report it), e.g. ``file:/x``."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()
