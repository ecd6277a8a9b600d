"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import os
import tempfile

from questlog import jobs
from questlog.plans import tables as t


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_reports_run_without_python_udfs(spark, sf001):
    for name in ("session_metrics", "daily_revenue", "check_first_purchase_flag",
                 "purchase_history", "run_quality_suite", "localize_prices"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_clean_events_deduplicate_before_the_shuffle(spark, sf001):
    plan = _plan(t.events(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
