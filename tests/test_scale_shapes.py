"""Large folders, hot accounts and similar ids do not end up in one task or one file."""

import glob
import os
import re

from pyspark.sql import functions as F

from questlog import jobs
from questlog.operators import models, monitoring, quality
from questlog.plans import marts
from questlog.operators.cleaning import clean_events
from questlog.sources import workspace
from questlog.streaming.landing import store_copies

from rows import landed, ts


def _many(spark, rows):
    """Copies of one made-up event with their own ids, in one folder, for 500 players."""
    one = landed(spark, [{"event_type": "session_start", "user_id": "u", "event_timestamp": ts(1)}])
    return one.drop("event_id", "user_id").crossJoin(spark.range(rows).select(
        F.format_string("event-%09d", "id").alias("event_id"),
        F.format_string("player-with-a-long-prefix-%06d", F.col("id") % 500).alias("user_id")))


def test_rule_counts_are_not_shuffled_by_column_name(spark, tmp_path):
    clean_events(_many(spark, 3_000)).write.parquet(str(tmp_path / "events"))
    spark.createDataFrame(
        [(10, "unique", "event_id", None), (20, "not_null", "level_id", None),
         (30, "accepted_values", "platform", ["web"]), (40, "not_null", "no_such", None)],
        "rule_id long, rule_type string, column_name string, accepted_values array<string>"
    ).coalesce(1).write.parquet(str(tmp_path / "rules"))
    # Low enough that only the rules may be broadcast, as with a large event table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        result = quality.run_quality_suite(spark.read.parquet(str(tmp_path / "events")),
                                           spark.read.parquet(str(tmp_path / "rules")))
        plan = result._jdf.queryExecution().executedPlan().toString()
        found = {r.rule_id: r.failures for r in result.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"hashpartitioning\(column_name#\d+, \d+\)", plan)
    assert found == {10: 0, 20: 3_000, 30: 1, 40: 0}


def test_no_rejected_rows_and_impossible_folder_dates(spark, tmp_path):
    os.makedirs(tmp_path / "data")
    _many(spark, 3).write.parquet(str(tmp_path / "data" / "game_events.parquet"))
    assert jobs.rejected_event_rows(spark, str(tmp_path / "data")).count() == 0
    listing = spark.createDataFrame(
        [("events/date=2026-02-30/a.parquet", 5), ("events/date=2026-02-03/a.parquet", 7)],
        "object_key string, size_bytes long")
    assert [tuple(r)[1:] for r in monitoring.landing_volume(listing).collect()] == [(1, 7)]


def test_declared_accepted_values_count_values(spark):
    events = clean_events(_many(spark, 5).withColumn("platform", F.lit("toaster")))
    rates = spark.createDataFrame([("US", "USD", 1.0)],
                                  "country_code string, currency_code string, rate_per_usd double")
    from questlog.operators import models
    rows = marts.run_declared_tests(spark, events, models.session_metrics(events), rates).collect()
    assert len(rows) == 44
    platform = [r for r in rows if r.table_name == "staged_events" and r.column_name == "platform"
                and r.test_name == "accepted_values"]
    assert [r.failures for r in platform] == [1]


def test_folders_are_written_side_by_side_only_inside_the_block(spark):
    before = spark.conf.get(workspace.OPEN_FILES_CONF)
    with workspace.folders_side_by_side(spark):
        assert spark.conf.get(workspace.OPEN_FILES_CONF) == str(workspace.OPEN_FILES)
    assert spark.conf.get(workspace.OPEN_FILES_CONF) == before


def test_user_sketches_are_kept_per_day_and_country_only(spark):
    sessions = spark.sql("""SELECT DATE '2026-01-01' AS event_date, 'DE' AS country_code,
        concat('u', id % 7) AS user_id, concat('s', id % 20) AS session_id FROM range(60)""")
    found = models.approx_daily_active_users(sessions)
    assert [(r.dau_estimate, r.total_sessions) for r in found.collect()] == [(7, 20)]
    sketches = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n")
                if "partial_approx_count_distinct" in line]
    assert sketches and not any("session_id" in line.split("functions")[0] for line in sketches)


def test_stored_copies_stay_in_place(spark, tmp_path):
    rows = landed(spark, [{"event_id": f"e{i}", "event_type": "session_start", "user_id": "u",
                           "event_timestamp": ts(1)} for i in range(50)])
    rows.coalesce(1).write.parquet(str(tmp_path / "landed"))
    store_copies(spark.read.parquet(str(tmp_path / "landed")), 0, str(tmp_path / "store"))
    ids = [r.event_id for r in spark.read.parquet(str(tmp_path / "store")).collect()]
    assert ids == [f"e{i}" for i in range(50)]
