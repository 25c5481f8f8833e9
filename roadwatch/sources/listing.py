"""Listing a footage tree as a table of files.

Day folders are found camera by camera; Spark then lists them in parallel and reads only
the files' metadata, never their content.  The listing is the input of
:mod:`roadwatch.operators.catalogue`.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import catalogue
from roadwatch.sources.files import qualify, subfolders

_LISTING = "path string, modification_time timestamp, length bigint"


def list_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """``(path, modification_time, length)`` of every file below the given folders.

    Spark's file source leaves out empty files when it reads; they are taken from its list
    of files, with length 0 and without a time.
    """
    folders = [folders] if isinstance(folders, str) else folders
    if not folders:
        return spark.createDataFrame([], _LISTING)
    # Folder names may hold characters that would otherwise be read as a pattern.
    plain = [re.sub(r"([\\{}\[\]*?])", r"\\\1", folder) for folder in folders]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(plain)
    read = files.select("path", F.col("modificationTime").alias("modification_time"), "length")
    # The two name local files in different ways.
    paths = spark.createDataFrame([(re.sub("^file:/+", "file:/", unquote(path)),) for path in files.inputFiles()], "path string")
    return paths.join(read, "path", "left").select("path", "modification_time", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"))


def discover_videos(spark: SparkSession, root: str, day: str | None, periods) -> DataFrame:
    """The existing videos of the given periods, of one day (``dd-MM-yyyy``) or, with None, of all, empty files included.

    Camera, date, period and video id come from the paths.  Other files and folders give nothing.
    """
    wanted = f"Video_{day}" if day else "Video_"
    days = [folder for camera in subfolders(spark, root) for folder in subfolders(spark, camera) if folder.rsplit("/", 1)[1].startswith(wanted)]
    videos = catalogue.video_catalogue(list_files(spark, days), qualify(spark, root)).where(F.col("period").isin(list(periods)))
    return videos.where(F.col("date") == day) if day else videos
