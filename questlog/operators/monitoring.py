"""Load monitoring: landing readiness and volume, load audits and table coverage.

The landing checks read the object listing of the landing area, never the data files, so they
run before a load. The audits read landed rows and apply the same validity rule as the load.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.rounding import ratio_half_up
from questlog.functions.timeparse import utc_date_of_text
from questlog.functions.validation import valid_raw_row
from questlog.operators.cleaning import dedup_any, dedup_earliest, rejected_rows, validate_events
from questlog.schema import LANDING_DAY_COLUMN

DROP_THRESHOLD = 0.30
LANDING_PREFIX = "events"
_DAY_KEY = r"^{prefix}/date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/"


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive, as column ``date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
        .alias("date"))


def _object_day(prefix: str) -> Column:
    return F.regexp_extract("object_key", _DAY_KEY.format(prefix=prefix), 1)


def landing_volume(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Objects and bytes per landing day folder ``{prefix}/date=D/`` (markers and temporary
    files included; other prefixes are not counted)."""
    day = _object_day(prefix)
    return (
        listing.filter(day != "")
        .groupBy(day.alias("_day"))
        .agg(F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
        .select(F.col("_day").try_cast("date").alias("date"), "file_count", "total_bytes")
        .filter(F.col("date").isNotNull())
    )


def partition_readiness(listing: DataFrame, dates: DataFrame,
                        prefix: str = LANDING_PREFIX) -> DataFrame:
    """For each expected date: objects, bytes (0 when none) and ready = at least one object."""
    vol = landing_volume(listing, prefix)
    out = dates.join(vol, "date", "left")
    n = F.coalesce("file_count", F.lit(0)).cast("bigint")
    return out.select(
        "date", n.alias("file_count"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        (n >= 1).alias("ready"),
    )


def volume_drop_alerts(listing: DataFrame, dates: DataFrame, threshold: float = DROP_THRESHOLD,
                       prefix: str = LANDING_PREFIX) -> DataFrame:
    """Compare each day's landed bytes with the previous calendar day's.

    ``drop_pct`` = (yesterday - today) / yesterday to 4 places; status ``alert`` when the exact
    drop is strictly above ``threshold``, ``skipped`` when yesterday has no bytes, else ``ok``.
    Yesterday is looked up by calendar date, so a missing day counts as 0 rather than being
    skipped over.
    """
    vol = landing_volume(listing, prefix).select("date", F.col("total_bytes").alias("_b"))
    today = dates.join(vol, "date", "left")
    prev = vol.select(F.date_add("date", 1).alias("date"), F.col("_b").alias("_y"))
    out = today.join(prev, "date", "left")
    t = F.coalesce("_b", F.lit(0)).cast("bigint")
    y = F.coalesce("_y", F.lit(0)).cast("bigint")
    limit = Fraction(str(threshold)).limit_denominator(10 ** 9)
    exact_alert = (y - t) * F.lit(limit.denominator) > y * F.lit(limit.numerator)
    return out.select(
        "date", t.alias("today_bytes"), y.alias("yesterday_bytes"),
        F.when(y != 0, ratio_half_up(y - t, y, 4)).alias("drop_pct"),
        F.when(y == 0, F.lit("skipped")).when(exact_alert, F.lit("alert"))
        .otherwise(F.lit("ok")).alias("status"),
    )


def event_type_counts(ev: DataFrame) -> DataFrame:
    """Rows per event type in the loaded table."""
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def date_coverage(ev: DataFrame) -> DataFrame:
    """Earliest and latest event date and the number of distinct days, as one row."""
    return ev.agg(
        F.min("event_date").alias("earliest_date"),
        F.max("event_date").alias("latest_date"),
        F.count_distinct("event_date").alias("total_days"),
    )


def ingest_audit(raw: DataFrame) -> DataFrame:
    """Per landing day: rows read, valid, dropped, distinct valid events and duplicate copies
    within the day. One pass over the landed rows."""
    valid = valid_raw_row()
    out = raw.groupBy(LANDING_DAY_COLUMN).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("event_id"))).alias("kept_rows"),
    )
    return out.select(
        LANDING_DAY_COLUMN, "rows_read", "valid_rows",
        (F.col("rows_read") - F.col("valid_rows")).alias("dropped_rows"),
        "kept_rows", (F.col("valid_rows") - F.col("kept_rows")).alias("duplicate_rows"),
    )


def duplicate_event_copies(raw: DataFrame) -> DataFrame:
    """Event ids with more than one valid landed row: copies, landing days and first and last
    landing day."""
    out = validate_events(raw).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(LANDING_DAY_COLUMN).alias("landing_days"),
        F.min(LANDING_DAY_COLUMN).alias("first_landing_date"),
        F.max(LANDING_DAY_COLUMN).alias("last_landing_date"),
    )
    return out.filter(F.col("copies") > 1)


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Valid landed rows per landing day and lag in days from the event's UTC date to the
    landing day (negative when a folder holds a later day's events)."""
    lag = F.datediff(F.to_date(LANDING_DAY_COLUMN), utc_date_of_text("event_timestamp"))
    return (
        validate_events(raw).groupBy(LANDING_DAY_COLUMN, lag.cast("int").alias("days_late"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dedup_count_comparison(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row comparing the earliest-copy and the any-copy de-duplication of valid rows; the
    two counts must agree."""
    valid = validate_events(raw).select("event_id", "ingestion_timestamp", LANDING_DAY_COLUMN,
                                        "user_id", "session_id", "event_type",
                                        "event_timestamp", "segment_id", "ab_test_group",
                                        "country_code", "platform", "device_type")
    n_valid = valid.agg(F.count(F.lit(1))).scalar()
    n_earliest = dedup_earliest(valid).agg(F.count(F.lit(1))).scalar()
    n_any = dedup_any(valid).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n_valid.alias("valid_rows"),
        n_earliest.alias("earliest_copy_rows"),
        n_any.alias("any_copy_rows"),
        (n_earliest == n_any).alias("counts_equal"),
    )


def quarantine_rejected(raw: DataFrame, path: str) -> None:
    """Write every landed row that fails validation, whole and with its ``reason``, to
    ``path`` (partitioned by landing day), kept apart from the event table."""
    (
        rejected_rows(raw).hint("rebalance", LANDING_DAY_COLUMN).write.mode("append")
        .partitionBy(LANDING_DAY_COLUMN).parquet(path)
    )


def rejected_event_rows(rejected: DataFrame) -> DataFrame:
    """Rejected landed rows (repeats included), with the first rule each breaks. Accepts
    landed rows or a quarantine folder's rows (which already carry ``reason``)."""
    if "reason" not in rejected.columns:
        rejected = rejected_rows(rejected)
    return rejected.select(
        F.col(LANDING_DAY_COLUMN).cast("string").alias(LANDING_DAY_COLUMN), "event_id",
        "user_id", "event_type", "event_timestamp", "reason")
