"""Hand-computed cases for the cleaning rules, models and checks."""

import datetime as dt

from pyspark.sql import functions as F

from questlog.operators import cleaning, enrichment, models, monitoring, quality

from rows import landed, ts


def d(day, month=1):
    return dt.date(2026, month, day)


def test_validation_rejects_bad_types_and_times(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "u", "event_timestamp": ts(1)},
        {"event_type": "Purchase_Made", "user_id": "u", "event_timestamp": ts(1)},
        {"event_type": "session_start ", "user_id": "u", "event_timestamp": ts(1)},
        {"event_type": "session_start", "user_id": "u", "event_timestamp": "2026-02-30T25:61:00Z"},
        {"event_type": "session_start", "user_id": "u", "event_timestamp": "NaN"},
        {"event_type": "session_start", "user_id": None, "event_timestamp": ts(1)},
        {"event_type": None, "user_id": "u", "event_timestamp": ts(1)},
    ])
    reasons = [r.reason for r in cleaning.rejected_rows(raw).orderBy("event_id").collect()]
    assert sorted(reasons) == sorted(["bad_event_type", "bad_event_type", "bad_event_timestamp",
                                      "bad_event_timestamp", "missing_user_id",
                                      "bad_event_type"])
    assert cleaning.clean_events(raw).count() == 1


def test_earliest_copy_keeps_missing_ingestion_time_first(spark):
    raw = landed(spark, [
        {"event_id": "x", "event_type": "session_start", "user_id": "u", "event_timestamp": ts(1),
         "ingestion_timestamp": ts(1, 10, 0, 5), "app_version": "a"},
        {"event_id": "x", "event_type": "session_start", "user_id": "u", "event_timestamp": ts(1),
         "ingestion_timestamp": ts(1, 10, 0, 0), "app_version": "b"},
        {"event_id": "x", "event_type": "session_start", "user_id": "u", "event_timestamp": ts(1),
         "ingestion_timestamp": None, "app_version": "c"},
    ])
    out = cleaning.clean_events(raw).collect()
    assert [r.app_version for r in out] == ["c"]


def test_session_over_midnight_is_one_row_dated_by_first_event(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "u", "event_timestamp": ts(1, 23, 58)},
        {"event_type": "purchase_made", "user_id": "u", "event_timestamp": ts(2, 0, 3),
         "price_usd": 2.5},
    ])
    ev = cleaning.clean_events(raw)
    s = models.session_metrics(ev).collect()
    assert len(s) == 1
    assert s[0].event_date == d(1) and s[0].session_duration_seconds == 300
    assert s[0].session_revenue_usd == 2.5 and s[0].had_purchase
    dau = models.daily_active_users(models.session_metrics(ev)).collect()
    assert [(r.date, r.total_revenue_usd) for r in dau] == [(d(1), 2.5)]
    rev = models.daily_revenue(ev, models.daily_active_users(models.session_metrics(ev))).collect()
    assert [(r.date, r.total_revenue_usd, r.arpu) for r in rev] == [(d(2), 2.5, None)]


def test_session_on_two_platforms_splits(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "u", "event_timestamp": ts(1), "platform": "iOS"},
        {"event_type": "level_complete", "user_id": "u", "event_timestamp": ts(1, 13),
         "platform": "web"},
    ])
    sessions = models.session_metrics(cleaning.clean_events(raw))
    assert sessions.count() == 2
    dup = quality.check_unique(sessions, "session_id").collect()
    assert [(r.key_value, r.n_rows) for r in dup] == [("s1", 2)]


def test_exact_day_retention(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "a", "session_id": "a0", "event_timestamp": ts(5)},
        {"event_type": "session_start", "user_id": "a", "session_id": "a1", "event_timestamp": ts(6)},
        {"event_type": "session_start", "user_id": "a", "session_id": "a8", "event_timestamp": ts(13)},
        {"event_type": "session_start", "user_id": "b", "session_id": "b0", "event_timestamp": ts(6)},
    ])
    ret = models.cohort_retention(models.session_metrics(cleaning.clean_events(raw)))
    got = {(r.days_since_install, r.cohort_size, r.retained_users, r.retention_rate_pct)
           for r in ret.collect()}
    assert got == {(0, 2, 2, 100.0), (1, 2, 1, 50.0)}
    assert {r.cohort_week for r in ret.collect()} == {d(5)}


def test_new_payers_counts_single_positive_purchase(spark):
    raw = landed(spark, [
        {"event_type": "purchase_made", "user_id": "old", "event_timestamp": ts(3), "price_usd": 2.0},
        {"event_type": "purchase_made", "user_id": "new", "event_timestamp": ts(3, 13), "price_usd": 1.0},
        {"event_type": "purchase_made", "user_id": "new", "event_timestamp": ts(3, 14), "price_usd": 1.0},
    ])
    ev = cleaning.clean_events(raw)
    r = models.daily_revenue(ev, models.daily_active_users(models.session_metrics(ev))).collect()[0]
    assert (r.new_payers, r.arppu, r.paying_users, r.transaction_count) == (1, 2.0, 2, 3)


def test_ab_results_drop_leaked_users(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "A", "event_timestamp": ts(1)},
        {"event_type": "purchase_made", "user_id": "A", "event_timestamp": ts(1, 13), "price_usd": 3.0},
        {"event_type": "session_start", "user_id": "B", "event_timestamp": ts(1)},
        {"event_type": "session_start", "user_id": "C", "event_timestamp": ts(1)},
        {"event_type": "session_start", "user_id": "C", "event_timestamp": ts(2),
         "ab_test_group": "treatment"},
        {"event_type": "purchase_made", "user_id": "C", "event_timestamp": ts(2, 13), "price_usd": 9.0},
    ])
    ev = cleaning.clean_events(raw)
    out = models.ab_test_results(models.experiment_assignments(ev), ev).collect()
    assert [(r.ab_test_group, r.total_users, r.conversion_rate_pct, r.avg_revenue_per_user,
             r.total_revenue_usd, r.leakage_users) for r in out] == [
        ("control", 2, 50.0, 1.5, 3.0, 1)]


def test_profile_install_from_first_session_start_with_install_date(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "u", "event_timestamp": ts(1),
         "acquisition_source": "organic"},
        {"event_type": "session_start", "user_id": "u", "event_timestamp": ts(2),
         "install_date": "2025-12-30", "acquisition_source": "referral"},
    ])
    ev = cleaning.clean_events(raw)
    p = models.user_profiles(models.session_metrics(ev), ev).collect()[0]
    assert (p.install_date, p.acquisition_source) == (dt.date(2025, 12, 30), "referral")


def test_currency_check_three_valued_logic(spark):
    rates = spark.createDataFrame([("DE", "EUR"), ("US", "USD")], "country_code string, currency_code string")
    pairs = [("DE", "USD"), ("ZZ", "USD"), ("DE", None), (None, "EUR"), ("ZZ", None), (None, "XXX")]
    raw = landed(spark, [
        {"event_type": "purchase_made", "user_id": "u", "event_timestamp": ts(1),
         "transaction_id": f"t{i}", "country_code": c, "local_currency_code": k}
        for i, (c, k) in enumerate(pairs)
    ])
    got = {r.transaction_id for r in quality.check_currency_country(cleaning.clean_events(raw), rates).collect()}
    assert got == {"t0", "t1", "t4", "t5"}


def test_session_duration_limit_is_strict(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "u", "session_id": "a", "event_timestamp": ts(1)},
        {"event_type": "level_complete", "user_id": "u", "session_id": "a", "event_timestamp": ts(2)},
        {"event_type": "session_start", "user_id": "u", "session_id": "b", "event_timestamp": ts(1)},
        {"event_type": "level_complete", "user_id": "u", "session_id": "b", "event_timestamp": ts(2, 12, 0, 1)},
    ])
    out = quality.check_session_duration(cleaning.clean_events(raw)).collect()
    assert [(r.session_id, r.duration_seconds, r.duration_hours) for r in out] == [("b", 86401, 24.0)]


def test_first_purchase_flag_cases(spark):
    def buys(user, flags):
        return [{"event_type": "purchase_made", "user_id": user, "event_timestamp": ts(1 + i),
                 "is_first_purchase": f, "transaction_id": f"{user}{i}"} for i, f in enumerate(flags)]
    raw = landed(spark, buys("p", [True, True, False]) + buys("q", [False, True]) + buys("r", [True, False]))
    out = quality.check_first_purchase_flag(cleaning.clean_events(raw)).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, []).append(r.violation_type)
    assert sorted(by_user["p"]) == ["multiple_first_purchase_flags"] * 3
    assert by_user["q"] == ["first_purchase_not_flagged"]
    assert "r" not in by_user


def test_session_before_install_uses_minimum_install_date(spark):
    raw = landed(spark, [
        {"event_type": "session_start", "user_id": "u", "session_id": "a", "event_timestamp": ts(6),
         "install_date": "2026-01-05"},
        {"event_type": "session_start", "user_id": "u", "session_id": "b", "event_timestamp": ts(7),
         "install_date": "2026-01-03"},
        {"event_type": "level_complete", "user_id": "u", "session_id": "c", "event_timestamp": ts(2)},
    ])
    out = quality.check_session_before_install(cleaning.clean_events(raw)).collect()
    assert [(r.session_id, r.days_before_install) for r in out] == [("c", 1)]


def test_volume_drop_alerts(spark):
    listing = spark.createDataFrame(
        [(f"events/date=2026-01-0{i}/part.parquet", b) for i, b in
         ((1, 100), (2, 70), (3, 48), (5, 50))],
        "object_key string, size_bytes bigint")
    dates = monitoring.date_spine(spark, "2026-01-01", "2026-01-05")
    out = {r.date.day: (r.status, r.drop_pct) for r in
           monitoring.volume_drop_alerts(listing, dates).collect()}
    assert out == {1: ("skipped", None), 2: ("ok", 0.3), 3: ("alert", 0.3143),
                   4: ("alert", 1.0), 5: ("skipped", None)}


def test_purchase_history_running_spend(spark):
    raw = landed(spark, [
        {"event_type": "purchase_made", "user_id": "u", "event_timestamp": ts(1), "price_usd": 0.99},
        {"event_type": "purchase_made", "user_id": "u", "event_timestamp": ts(3), "price_usd": None},
        {"event_type": "purchase_made", "user_id": "u", "event_timestamp": ts(3), "price_usd": 1.01,
         "event_id": "a-first-by-id"},
    ])
    out = enrichment.purchase_history(cleaning.clean_events(raw)).orderBy("purchase_number").collect()
    assert [(r.purchase_number, r.true_first_purchase, r.running_spend_usd) for r in out] == [
        (1, True, 0.99), (2, False, 2.0), (3, False, 2.0)]
    assert out[1].event_id == "a-first-by-id"


def test_half_up_rounding_of_exact_ratios(spark):
    from questlog.functions.rounding import ratio_half_up
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2000), (2, 3), (1, 0)], "n long, d long")
    got = [r.x for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert got == [0.13, -0.13, 0.0, 0.67, None]


def test_purchase_lead_up_counts_across_hours(spark):
    session = [("level_complete", ts(1, 9)), ("purchase_made", ts(1, 9)), ("ad_watched", ts(1, 12)),
               ("purchase_made", ts(2, 0, 0, 5))]
    rows = [{"event_id": f"e{i}", "user_id": "u", "event_type": kind, "event_timestamp": at}
            for i, (kind, at) in enumerate(session)]
    rows.append({"event_id": "other", "user_id": "v", "event_type": "purchase_made",
                 "event_timestamp": ts(1, 13)})
    found = {r.event_id: tuple(r)[4:] for r in
             models.purchase_lead_up(cleaning.clean_events(landed(spark, rows))).collect()}
    assert found == {"e1": (1, 0, 0, "level_complete", 0), "e3": (1, 1, 0, "ad_watched", 43205),
                     "other": (0, 0, 0, None, None)}
