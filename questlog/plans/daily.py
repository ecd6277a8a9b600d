"""The daily chain: landing readiness, volume comparison, daily load, mart rebuild and the
quality suite, in that order, as called by whatever scheduler runs it.

Each step is a Spark job; the chain itself only passes small step results (counts, flags)
between them. A missing landing day stops the chain before the load; a volume drop is reported
but never stops it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.operators import monitoring, quality
from questlog.plans import ingest, marts
from questlog.schema import LANDING_DAY_COLUMN
from questlog.sources import event_table

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])


def run_daily(spark: SparkSession, run_date: str, day_rows: DataFrame, listing: DataFrame,
              table: str, marts_target: str, rules: DataFrame) -> DataFrame:
    """Run the chain for ``run_date`` and return one row per step.

    ``day_rows`` are the landed rows of that day, ``listing`` the landing area's object list,
    ``table`` the event table's path and ``marts_target`` the folder the marts are rebuilt in.
    """
    steps = []
    day = dt.date.fromisoformat(run_date)
    dates = monitoring.date_spine(spark, day, day)

    ready = monitoring.partition_readiness(listing, dates).collect()[0]
    steps.append((1, "partition_readiness", "ok" if ready["ready"] else "failed",
                  f"files={ready['file_count']} bytes={ready['total_bytes']}"))
    if not ready["ready"]:
        steps += [(i, name, "skipped", "landing day not ready")
                  for i, name in ((2, "volume_comparison"), (3, "daily_load"),
                                  (4, "mart_rebuild"), (5, "quality_suite"))]
        return spark.createDataFrame(steps, STEP_SCHEMA)

    volume = monitoring.volume_drop_alerts(listing, dates).collect()[0]
    steps.append((2, "volume_comparison", volume["status"],
                  f"today={volume['today_bytes']} yesterday={volume['yesterday_bytes']} "
                  f"drop={volume['drop_pct']}"))

    merged = ingest.ingest(spark, day_rows, table, mode="daily")
    steps.append((3, "daily_load", "ok",
                  f"before={merged.rows_before} added={merged.rows_added} "
                  f"after={merged.rows_after}"))

    ev = event_table.read_event_table(spark, table)
    published = marts.materialize_marts(spark, ev, marts_target)
    steps.append((4, "mart_rebuild", "ok", ",".join(sorted(published.tables))))

    suite = quality.run_quality_suite(ev, rules)
    failed = suite.filter(~F.col("passed")).select("rule_id").orderBy("rule_id").collect()
    steps.append((5, "quality_suite", "ok" if not failed else "failed",
                  "failed rules: " + ",".join(str(r[0]) for r in failed) if failed
                  else "all rules passed"))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def latest_ready_day(raw: DataFrame, listing: DataFrame) -> str | None:
    """The latest landing day that has both landed rows and objects in the listing."""
    listed = monitoring.landing_volume(listing).select(
        F.date_format("date", "yyyy-MM-dd").alias(LANDING_DAY_COLUMN))
    days = raw.select(LANDING_DAY_COLUMN).distinct().join(listed, LANDING_DAY_COLUMN)
    return days.agg(F.max(LANDING_DAY_COLUMN)).collect()[0][0]
