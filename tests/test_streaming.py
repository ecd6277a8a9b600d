"""Streams count the earliest-ingested copy of an event, in whatever order copies arrive."""

import os

import pytest
from pyspark.sql import functions as F

from questlog.operators import models
from questlog.operators.cleaning import clean_events
from questlog.sources.landing import read_landing_backfill, write_landing_parquet
from questlog.streaming import jobs, landing

from rows import landed, ts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def arrivals(spark):
    """Two deliveries; the second brings earlier copies of a purchase and of a whole session."""
    buy = {"event_id": "p", "event_type": "purchase_made", "user_id": "u1",
           "local_currency_code": "USD", "price_usd": 5.0}
    late = landed(spark, [
        {"event_id": "a", "event_type": "session_start", "user_id": "u1",
         "event_timestamp": ts(1)},
        {**buy, "session_id": "s2", "event_timestamp": ts(2), "ingestion_timestamp": ts(9),
         "price_local_currency": -5.0, "landing_date": "2026-01-09"},
    ])
    early = landed(spark, [
        {**buy, "session_id": "s1", "event_timestamp": ts(1, 13), "price_local_currency": 5.0,
         "ingestion_timestamp": ts(1, 14), "landing_date": "2026-01-01"},
        {"event_id": "a", "event_type": "session_start", "user_id": "u1", "session_id": "s3",
         "event_timestamp": ts(1), "ingestion_timestamp": ts(8), "landing_date": "2026-01-08"},
    ])
    return late, early


def test_a_better_copy_that_arrives_later_replaces_the_first(spark, arrivals, tmp_path):
    rates = spark.createDataFrame([("US", "USD", 1.0)],
                                  "country_code string, currency_code string, rate_per_usd double")
    folder = {name: str(tmp_path / name) for name in
              ("landing", "out", "checkpoint", "checks", "checks-checkpoint")}
    for number, delivery in enumerate(arrivals):
        part = os.path.join(str(tmp_path), f"delivery-{number}")
        write_landing_parquet(delivery, part)
        for day in [d for d in os.listdir(part) if d.startswith("date=")]:
            os.makedirs(os.path.join(folder["landing"], day), exist_ok=True)
            for file in [f for f in os.listdir(os.path.join(part, day)) if f.endswith("parquet")]:
                os.link(os.path.join(part, day, file), os.path.join(folder["landing"], day, file))
        jobs.session_stream(spark, folder["landing"], folder["out"], folder["checkpoint"],
                            with_daily_active_users=True)
        jobs.row_checks(spark, folder["landing"], rates, folder["checks"],
                        folder["checks-checkpoint"])
        found = {r.check_name for r in jobs.read_row_checks(spark, folder["checks"]).collect()}
        assert found == ({"purchase_price"} if number == 0 else set())
    sessions = models.session_metrics(clean_events(arrivals[0].union(arrivals[1])))
    assert _rows(jobs.read_sessions(spark, folder["out"]).select(sessions.columns)) == _rows(
        sessions)
    assert _rows(jobs.read_daily_active_users(spark, folder["out"])) == _rows(
        models.daily_active_users(sessions))
    assert sessions.where(F.col("session_id") == "s2").count() == 0


def test_files_typed_differently_stream_to_the_batch_result(spark, tmp_path):
    root = str(tmp_path / "landing")
    for day, kind in ((1, "double"), (2, "bigint")):
        rows = landed(spark, [
            {"event_id": f"s{day}", "event_type": "session_start", "user_id": "u",
             "session_id": f"s{day}", "event_timestamp": ts(day), "player_level": 3.0}])
        write_landing_parquet(rows.withColumn("player_level", F.col("player_level").cast(kind)),
                              root)
    jobs.session_stream(spark, root, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    expected = models.session_metrics(clean_events(read_landing_backfill(spark, root)))
    found = jobs.read_sessions(spark, str(tmp_path / "out")).select(expected.columns)
    assert _rows(found) == _rows(expected) and expected.count() == 2


def test_first_events_are_taken_without_moving_rows(spark, arrivals, tmp_path):
    store = str(tmp_path / "copies")
    for batch_id, delivery in enumerate([arrivals[0].union(arrivals[1]), arrivals[1]]):
        landing.store_copies(delivery, batch_id, store)
        copies = landing.read_copies(spark, store, batch_id)
        ids = copies.filter(F.col("batch_id") == batch_id)
        events = landing.events_of(copies, ids, batch_id)
        assert _rows(events) == _rows(clean_events(arrivals[0].union(arrivals[1])))
        if batch_id == 0:
            plan = events._jdf.queryExecution().executedPlan().toString()
            assert "Join" not in plan and "Exchange" not in plan
