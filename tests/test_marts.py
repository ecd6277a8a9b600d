"""Marts are replaced only when complete, and every kind of declared test finds what it is for."""

import pytest
from pyspark.sql import functions as F

from questlog.operators import models
from questlog.operators.cleaning import clean_events
from questlog.plans import marts

from rows import landed, ts


def _events(spark, users):
    return clean_events(landed(spark, [
        {"event_type": "session_start", "user_id": f"u{i}", "session_id": f"s{i}",
         "event_timestamp": ts(1 + i)} for i in range(users)]))


def test_a_refresh_that_stops_halfway_leaves_the_last_marts(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "marts")
    with pytest.raises(FileNotFoundError):
        marts.read_mart(spark, target, "sessions")
    marts.materialize_marts(spark, _events(spark, 2), target)
    assert marts.read_mart(spark, target, "user_profiles").count() == 2

    built = marts.build_marts

    def broken(ev, sessions):
        return built(ev, sessions) | {"user_profiles": sessions.select(F.raise_error(F.lit("stop")))}

    monkeypatch.setattr(marts, "build_marts", broken)
    with pytest.raises(Exception, match="stop"):
        marts.materialize_marts(spark, _events(spark, 3), target)
    for name in ("sessions", "user_profiles"):
        assert marts.read_mart(spark, target, name).count() == 2
        assert spark.table(name).count() == 2

    monkeypatch.setattr(marts, "build_marts", built)
    marts.materialize_marts(spark, _events(spark, 3), target)
    assert marts.read_mart(spark, target, "user_profiles").count() == 3


def test_planted_violations_are_counted_by_the_right_tests(spark):
    buy = {"event_type": "purchase_made", "user_id": "u1", "local_currency_code": "USD",
           "price_usd": 1.0, "is_first_purchase": True}
    ev = clean_events(landed(spark, [
        {"event_type": "session_start", "user_id": "u1", "event_timestamp": ts(3),
         "install_date": "2026-01-05", "segment_id": None},
        {"event_type": "session_start", "user_id": "u2", "session_id": "s2", "platform": "toaster",
         "event_timestamp": ts(1)},
        {"event_type": "level_complete", "user_id": "u2", "session_id": "s2", "platform": "abacus",
         "event_timestamp": ts(2, 13)},
        buy | {"event_timestamp": ts(3, 13), "price_local_currency": 0.0},
        buy | {"event_timestamp": ts(3, 14), "price_local_currency": 1.0,
               "local_currency_code": "XXX"},
        {"event_type": "ad_watched", "user_id": "u1", "event_timestamp": ts(3, 15),
         "completed": True, "reward_granted": True, "currency_before": 9.0, "currency_after": 1.0},
    ]))
    ev = ev.unionByName(ev.filter("event_type = 'level_complete'"))
    rates = spark.createDataFrame([("US", "USD", 1.0)],
                                  "country_code string, currency_code string, rate_per_usd double")
    found = marts.run_declared_tests(spark, ev, models.session_metrics(ev), rates).collect()
    assert len(found) == 44
    failures = {(r.table_name, r.test_name, r.column_name): r.failures for r in found}
    staged = {k[1:]: n for k, n in failures.items() if k[0] == "staged_events" and n}
    assert staged == {
        ("not_null", "segment_id"): 1, ("unique", "event_id"): 1,
        ("accepted_values", "platform"): 2, ("purchase_prices_positive", None): 1,
        ("currency_matches_country", None): 1, ("ad_reward_balance_consistent", None): 1,
        ("session_duration_under_24h", None): 1, ("first_purchase_flag_consistent", None): 2,
        ("no_session_before_install", None): 1}
    assert all(r.passed == (r.failures == 0) for r in found)
