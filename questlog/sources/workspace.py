"""Shared work folder for jobs that write intermediate tables.

On a cluster every executor must see the same folder, so jobs take it from the session's
``spark.checkpoint.dir`` (the same place reliable checkpoints go). Only a local-mode session
without that setting gets a private temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Folders that one task writes side by side; with more, Spark sorts what is left.
OPEN_FILES = 64


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets its own."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        current = sc.getCheckpointDir()
        configured = current.rsplit("/", 1)[0] if current else None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="questlog-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/questlog-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder, for plans that read it more than once.

    Unlike a checkpoint of rows, the Parquet files still let each reader take only its columns,
    and their size tells Spark whether the table is small enough to broadcast.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep a file open for each folder of a task.

    Otherwise Spark sorts the rows of each task by folder first. Event rows are wide and mostly
    NULL, some twenty times larger in memory than in a shuffle file, so that sort spills.
    """
    previous = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, previous)
