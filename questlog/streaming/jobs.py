"""Streaming jobs over landing files: load volume, row checks, sessions and daily actives.

Every job takes the landing root, an output folder and a checkpoint folder, runs until the
files present are consumed (``availableNow``; a scheduler restarts it for new files), and can
be stopped and restarted at any point: state and source progress live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.validation import valid_raw_row
from questlog.operators import models, quality
from questlog.operators.models import _is
from questlog.schema import LANDING_DAY_COLUMN
from questlog.streaming.landing import (
    BATCH_COLUMN,
    events_of,
    landed_rows,
    landing_file_stream,
    landing_stream,
    latest_version,
    newest_results,
    read_copies,
    run_to_end,
    store_copies,
)


# --- load volume --------------------------------------------------------------------------------

def landing_counts(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Raw and valid rows per landing day and event type, kept up to date in ``out``.

    A streaming aggregation holds the counts in the state store; each micro-batch writes the
    groups it changed under ``batch_id=N`` and ``read_landing_counts`` takes the newest.
    """
    raw = landing_stream(spark, landing_root, max_files_per_trigger)
    counts = raw.groupBy(LANDING_DAY_COLUMN, "event_type").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(valid_raw_row(), 1)).alias("valid_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")

    q = (counts.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def read_landing_counts(spark: SparkSession, out: str) -> DataFrame:
    versions = spark.read.parquet(out)
    return latest_version(versions, [LANDING_DAY_COLUMN, "event_type"]).select(
        F.col(LANDING_DAY_COLUMN).cast("string").alias(LANDING_DAY_COLUMN), "event_type",
        "rows_read", "valid_rows")


# --- row checks --------------------------------------------------------------------------------

def row_check_violations(ev: DataFrame, rates: DataFrame) -> DataFrame:
    """``(check_name, event_id)`` for purchases with a non-positive local price, purchases whose
    currency contradicts the rates table, and ads that lowered the balance. Stateless per row,
    so it runs on a stream as well as on a table; the rates lookup is a stream-static join."""
    buys = ev.filter(_is("purchase_made"))
    price = buys.filter(F.col("price_local_currency") <= 0).select(
        F.lit("purchase_price").alias("check_name"), "event_id")
    keys = quality.allowed_currency_keys(rates).withColumn("_matched", F.lit(True))
    cond = (buys["country_code"].eqNullSafe(keys["_c"])
            & buys["local_currency_code"].eqNullSafe(keys["_k"]))
    currency = (
        buys.join(keys, cond, "left_outer").filter(F.col("_matched").isNull())
        .select(F.lit("currency_country").alias("check_name"), buys["event_id"])
    )
    ads = quality.check_ad_reward_balance(ev).select(
        F.lit("ad_reward_balance").alias("check_name"), "event_id")
    return price.unionByName(currency).unionByName(ads)


def row_checks(spark: SparkSession, landing_root: str, rates: DataFrame, out: str,
               checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Check the events of each micro-batch and write their violations to
    ``out/violations/batch_id=N``. An event is checked again when another copy of it arrives;
    ``read_row_checks`` takes the last verdict on each."""
    files = landing_file_stream(spark, landing_root, max_files_per_trigger)

    def check(batch: DataFrame, batch_id: int) -> None:
        store_copies(landed_rows(batch, landing_root), batch_id, f"{out}/copies")
        copies = read_copies(spark, f"{out}/copies", batch_id)
        ids = copies.filter(F.col(BATCH_COLUMN) == batch_id)
        (row_check_violations(events_of(copies, ids, batch_id), rates).write.mode("overwrite")
         .parquet(f"{out}/violations/{BATCH_COLUMN}={batch_id}"))

    q = (files.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def read_row_checks(spark: SparkSession, out: str) -> DataFrame:
    checked = spark.read.parquet(f"{out}/copies").select("event_id", BATCH_COLUMN)
    return newest_results(spark.read.parquet(f"{out}/violations"), checked, "event_id").select(
        "check_name", "event_id")


# --- sessions and daily actives --------------------------------------------------------------

def read_sessions(spark: SparkSession, out: str, upto_batch: int | None = None) -> DataFrame:
    """The session table: of each session id the rows that rebuilt it last."""
    rows, rebuilt = (spark.read.parquet(f"{out}/{name}") for name in ("sessions", "session_ids"))
    if upto_batch is not None:
        rows, rebuilt = (d.filter(F.col(BATCH_COLUMN) <= upto_batch) for d in (rows, rebuilt))
    return newest_results(rows, rebuilt, "session_id").drop(BATCH_COLUMN)


def read_daily_active_users(spark: SparkSession, out: str) -> DataFrame:
    """Daily active users: for each date, the rows of the newest batch that recomputed it."""
    dates = spark.read.parquet(f"{out}/dau_dates")
    newest = dates.groupBy("date").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    rows = spark.read.parquet(f"{out}/dau")
    return rows.join(newest, ["date", BATCH_COLUMN]).drop(BATCH_COLUMN).select(
        "date", "country_code", "dau", "total_sessions", "paid_users",
        "avg_session_duration_seconds", "total_revenue_usd", "total_ad_revenue_usd")


def session_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str,
                   with_daily_active_users: bool = False,
                   max_files_per_trigger: int | None = None) -> None:
    """Maintain the session table (and optionally daily active users) under ``out``.

    Each micro-batch stores its copies, finds the sessions that its events belong to now or
    belonged to before, and rebuilds those from the best copies of their events. New versions
    go to ``sessions/batch_id=N`` and the ids to ``session_ids``, so a session that lost all its
    events is replaced by nothing. With daily active users, every date that a rebuilt session
    had or now has is recomputed the same way, in ``dau`` and ``dau_dates``.
    """
    files = landing_file_stream(spark, landing_root, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store_copies(landed_rows(batch, landing_root), batch_id, f"{out}/copies")
        copies = read_copies(spark, f"{out}/copies", batch_id)
        ids = copies.filter(F.col(BATCH_COLUMN) == batch_id)
        # A session is touched if any copy of these events, counted or not, names it.
        touched = (copies.join(ids.select("event_id").distinct(), "event_id", "left_semi")
                   .select("session_id").distinct())
        this = f"{BATCH_COLUMN}={batch_id}"
        touched.write.mode("overwrite").parquet(f"{out}/session_ids/{this}")
        touched = spark.read.parquet(f"{out}/session_ids/{this}")
        # The first micro-batch touches every session there is.
        members = copies.join(touched, "session_id", "left_semi")
        events = events_of(copies, members, batch_id)
        if batch_id > 0:
            events = events.join(touched, "session_id", "left_semi")
        models.session_metrics(events).write.mode("overwrite").parquet(f"{out}/sessions/{this}")
        if not with_daily_active_users:
            return
        current = read_sessions(spark, out, upto_batch=batch_id)
        dates = spark.read.parquet(f"{out}/sessions/{this}").select("event_date")
        if batch_id > 0:
            before = read_sessions(spark, out, upto_batch=batch_id - 1)
            dates = dates.union(before.join(touched, "session_id", "left_semi")
                                .select("event_date"))
        dates = dates.select(F.col("event_date").alias("date")).distinct()
        dates.write.mode("overwrite").parquet(f"{out}/dau_dates/{BATCH_COLUMN}={batch_id}")
        affected = current.join(dates.withColumnRenamed("date", "event_date"), "event_date",
                                "left_semi")
        (models.daily_active_users(affected)
         .write.mode("overwrite").parquet(f"{out}/dau/{BATCH_COLUMN}={batch_id}"))

    q = (files.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
