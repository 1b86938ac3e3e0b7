"""Files that tasks write and read themselves, in any store that ``pyarrow.fs`` can open."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of ``path`` (a URI or a local path) and the path within it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[5:7] != "//" else path)
    return fs.LocalFileSystem(), path


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` below the shared folder of ``spark.checkpoint.dir``, or below
    the context's checkpoint folder where that setting is missing."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back, so that later jobs
    neither compute it again nor depend on the executors that did. What the write has shuffled
    leaves the disks at its end (from Spark 4.1 on), not only when the driver collects its garbage.

    Python functions in ``df`` get ``batch_rows`` rows at a time, if given, which bounds the memory that
    long texts take on both sides.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    before = {_BATCH_ROWS: spark.conf.get(_BATCH_ROWS), _SHUFFLE_CLEANUP: spark.conf.get(_SHUFFLE_CLEANUP, "false")}
    try:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        if batch_rows:
            spark.conf.set(_BATCH_ROWS, batch_rows)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def joinable(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df``, a stored table of short rows, marked for broadcast if it has at most ``max_rows``
    rows; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df
