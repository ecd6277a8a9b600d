"""Results do not depend on how the input is split; day 0 retention is always 100%;
session revenue totals equal purchase totals."""

from pyspark.sql import functions as F

from questlog.operators import cleaning, models
from questlog.plans import tables as t


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    raw = t.raw_events(spark, sf001)
    baseline = None
    for n in (1, 7, 23):
        ev = cleaning.clean_events(raw.repartition(n))
        got = (_rows(models.session_metrics(ev)), _rows(models.user_profiles(models.session_metrics(ev), ev)))
        baseline = baseline or got
        assert got == baseline


def test_day_zero_retention_and_revenue_totals(spark, odd):
    ev = t.events(spark, odd)
    sessions = models.session_metrics(ev)
    ret = models.cohort_retention(sessions)
    assert {r.retention_rate_pct for r in ret.filter("days_since_install = 0").collect()} == {100.0}
    by_session = sessions.agg(F.sum(F.col("session_revenue_usd").cast("decimal(38,4)"))).first()[0]
    by_event = (ev.filter("event_type = 'purchase_made'")
                .agg(F.sum(F.col("price_usd").cast("decimal(38,4)"))).first()[0])
    assert by_session == by_event
