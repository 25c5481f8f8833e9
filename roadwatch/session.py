"""Session-level helpers: shared work folders and a local session for tools."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set does it fall back to a folder under the session's
    warehouse, and register that as the checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/roadwatch/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "roadwatch", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``roadwatch`` importable by Python workers (once per context).

    Operators that run Python inside tasks (tracking, decoding, detection)
    refer to module-level code; the package is zipped on the driver and
    distributed with ``addPyFile``, which Spark copies to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="roadwatch-py-"), "roadwatch.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(key)


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that ``materialize`` wrote in this process and that are still in use.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries run in this block delete their shuffle files when they end.

    Otherwise these stay until the driver next collects garbage, and the steps of a long job add up on disk.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used after expensive steps (inference, tracking) whose output feeds several
    branches: the step runs once, and the returned DataFrame's lineage starts
    at the written table, so a lost executor never reruns the step.  The table stays
    until ``discard`` is called on the returned DataFrame.  What the step shuffled is
    deleted as soon as the table is written.
    """
    path = run_folder(df.sparkSession, job)
    with _shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing will read them again."""
    for table in tables:
        path = _WRITTEN.pop(table)
        sc = table.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
