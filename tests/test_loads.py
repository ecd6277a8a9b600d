"""Loads, merges and table maintenance keep every row exactly once."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from questlog.operators import cleaning, maintenance
from questlog.schema import EVENT_SCHEMA, REPORTED_COLUMNS
from questlog.sources import  landing

from rows import landed, ts


def _history(spark):
    """Three landing days with a replay, an exact repeat, a late event and rejected rows."""
    return landed(spark, [
        {"event_id": "a", "event_type": "session_start", "user_id": "u1", "event_timestamp": ts(1)},
        {"event_id": "b", "event_type": "level_complete", "user_id": "u1", "event_timestamp": ts(1, 13)},
        {"event_id": "b", "event_type": "level_complete", "user_id": "u1", "event_timestamp": ts(1, 13)},
        {"event_id": "c", "event_type": "session_start", "user_id": "u2", "event_timestamp": ts(2)},
        {"event_id": "b", "event_type": "level_complete", "user_id": "u1", "event_timestamp": ts(1, 13),
         "ingestion_timestamp": ts(3), "landing_date": "2026-01-03"},
        {"event_id": "d", "event_type": "ad_watched", "user_id": "u2", "event_timestamp": ts(1, 9),
         "landing_date": "2026-01-03"},
        {"event_id": "e", "event_type": "heartbeat", "user_id": "u2", "event_timestamp": ts(3)},
        {"event_id": None, "event_type": "session_start", "user_id": "u2", "event_timestamp": ts(3)},
    ])


def _first_landing_counts(raw):
    """Brute force: an id is added on the first landing day holding a valid copy of it."""
    firsts = (cleaning.validate_events(raw).groupBy("event_id")
              .agg(F.min("landing_date").alias("landing_date"))
              .groupBy("landing_date").count().collect())
    return {r.landing_date: r["count"] for r in firsts}


def test_backfill_read_survives_days_typed_differently(spark):
    from questlog.sources import landing
    root = os.path.join(tempfile.mkdtemp(), "landing")
    day1 = spark.createDataFrame([("a", "level_complete", 3)], "event_id string, event_type string, level_number long")
    day2 = spark.createDataFrame([("b", "level_complete", 4.0)], "event_id string, event_type string, level_number double")
    day1.write.parquet(os.path.join(root, "date=2026-01-01"))
    day2.write.parquet(os.path.join(root, "date=2026-01-02"))
    back = landing.read_landing_backfill(spark, root)
    got = sorted((r.event_id, r.level_number, r.landing_date) for r in back.collect())
    assert got == [("a", 3.0, "2026-01-01"), ("b", 4.0, "2026-01-02")]


def _files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(folder, "*", "*.parquet"))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_copies_dropped_by_their_place_are_those_dropped_by_order(spark, tables):
    raw = cleaning.validate_events(landing.read_raw_events(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], tables, "game_events.parquet")))
    ours, expected = cleaning.drop_later_copies(raw), cleaning.dedup_earliest(raw)
    assert ours.columns == expected.columns
    columns = [*REPORTED_COLUMNS, "ingestion_timestamp", "landing_date"]
    assert ours.select(columns).exceptAll(expected.select(columns)).count() == 0
    assert ours.count() == expected.count()
    plan = ours._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "hashpartitioning" not in plan


def test_many_copies_are_dropped_without_moving_the_other_rows(spark, tmp_path, monkeypatch):
    rows = [{"event_id": f"e{i % 70}", "event_type": "heartbeat", "user_id": f"u{i}",
             "event_timestamp": ts(1), "ingestion_timestamp": ts(1 + i % 3)} for i in range(100)]
    landed(spark, rows).repartition(3).write.parquet(str(tmp_path / "landed"))
    raw = spark.read.parquet(str(tmp_path / "landed"))
    monkeypatch.setattr(cleaning, "MARKED_TOGETHER", 12)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ours = cleaning.drop_later_copies(raw)
        assert "hashpartitioning" not in ours._jdf.queryExecution().executedPlan().toString()
        assert ours.count() == 70
        assert ours.exceptAll(cleaning.dedup_earliest(raw)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_typing_in_steps_equals_typing_at_once(spark, sf001):
    raw = cleaning.validate_events(landing.read_raw_events(
        spark, os.path.join(sf001, "game_events.parquet")))
    steps = cleaning.stage_events(cleaning.normalize_timestamps(cleaning.coerce_types(raw)))
    once = cleaning.stage_events(raw)
    assert steps.schema == once.schema
    assert steps.exceptAll(once).count() == 0 and once.count() == steps.count()


def test_all_columns_of_the_loaded_table_have_their_types(spark, sf001):
    from questlog import jobs
    loaded = jobs.landing_backfill_load(spark, sf001)
    assert len(loaded.columns) == 78
    assert [(f.name, f.dataType) for f in loaded.schema] == [
        (f.name, f.dataType) for f in EVENT_SCHEMA]


def test_files_of_one_day_may_differ_in_their_types(spark, tmp_path):
    root = str(tmp_path / "landing")
    for number, kind in enumerate(["double", "bigint", "double", "string", "bigint"]):
        (spark.sql(f"SELECT 'e{number}' AS event_id, CAST({number} AS {kind}) AS score")
         .write.mode("append").parquet(f"{root}/date=2026-02-0{1 + number // 3}"))
    back = landing.read_landing_backfill(spark, root).select("event_id", "score", "landing_date")
    assert sorted(map(tuple, back.collect())) == [
        (f"e{n}", float(n), f"2026-02-0{1 + n // 3}") for n in range(5)]
    assert landing.read_landing_files(spark, root, []).count() == 0
