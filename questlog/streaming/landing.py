"""Structured Streaming over the landing area.

Landing day folders (``<root>/date=YYYY-MM-DD/``) are read as a file stream; Spark records which
files each micro-batch consumed in the query's checkpoint, so a restarted query resumes where it
stopped. No watermark is used anywhere, so an event landing days late still updates its own day.

De-duplication on ``event_id`` spans the whole stream and follows the batch load's rule: the
earliest-ingested copy counts, whenever it arrives. Every micro-batch stores the copies it
brought (one folder each), and results that a new copy can change are rebuilt from that store.

Sinks that must replace earlier results (sessions, daily active users) are written per
micro-batch under ``batch_id=N``; a replayed batch overwrites only its own folder, which makes
the writes idempotent, and readers take the newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.operators.cleaning import (
    clean_events,
    drop_later_copies,
    stage_events,
    validate_events,
)
from questlog.schema import LANDING_DAY_COLUMN, LANDING_SCHEMA
from questlog.sources.landing import (
    LANDING_PARTITION,
    conform_landing,
    landing_files,
    read_landing_files,
)

BATCH_COLUMN = "batch_id"
_STORE_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def landing_file_schema() -> T.StructType:
    """Schema of the landing files plus the ``date`` folder column."""
    fields = [f for f in LANDING_SCHEMA.fields if f.name != LANDING_DAY_COLUMN]
    return T.StructType(fields + [T.StructField(LANDING_PARTITION, T.StringType())])


def landing_stream(spark: SparkSession, landing_root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream, conformed to the landing schema, with ``landing_date``.

    Only for jobs that read text columns: a file that types a number differently cannot be read
    by a stream's fixed schema. Other jobs take ``landing_file_stream``."""
    reader = spark.readStream.schema(landing_file_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(landing_root)
    return conform_landing(df.withColumn(LANDING_DAY_COLUMN, F.col(LANDING_PARTITION))
                           .drop(LANDING_PARTITION))


def landing_file_stream(spark: SparkSession, landing_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The names of landing files as a stream, for jobs that read all columns: each micro-batch
    opens its files with ``landed_rows``, so they need not agree on the types of columns."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landing_files(reader, landing_root).select("path")


def landed_rows(batch: DataFrame, landing_root: str) -> DataFrame:
    """The rows of the landing files that a micro-batch names."""
    files = sorted(r.path for r in batch.collect())
    return read_landing_files(batch.sparkSession, landing_root, files)


def store_copies(batch: DataFrame, batch_id: int, store: str) -> None:
    """Keep the valid landed rows of one micro-batch, the earliest copy of each event, under
    ``store/batch_id=N``; a replayed batch rewrites only its own folder."""
    (drop_later_copies(validate_events(batch)).write.mode("overwrite")
     .option("compression", "zstd").parquet(f"{store}/{BATCH_COLUMN}={batch_id}"))


def read_copies(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """All copies that arrived up to and including micro-batch ``batch_id``."""
    return (spark.read.schema(_STORE_SCHEMA).parquet(store)
            .filter(F.col(BATCH_COLUMN) <= batch_id))


def events_of(copies: DataFrame, ids: DataFrame, batch_id: int) -> DataFrame:
    """The clean events with these ``event_id``: for each the best of its copies so far.

    ``ids`` holds at least the ids that micro-batch ``batch_id`` brought. The first one stored one
    copy of each event and nothing was there before, so its wide rows are taken as they are."""
    if batch_id == 0:
        return stage_events(copies)
    return clean_events(copies.join(ids.select("event_id").distinct(), "event_id", "left_semi"),
                        narrow=True)


def newest_results(rows: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """Of each key only the rows of the last micro-batch that rebuilt it, which may be none."""
    newest = rebuilt.groupBy(key).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(newest, [key, BATCH_COLUMN]).select(*rows.columns)


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row of each key among per-batch versions (largest ``batch_id``)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(BATCH_COLUMN).desc())
    return df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to consume its input, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
