"""Build small landed-event tables for tests. All values are made up for the tests."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from questlog.schema import LANDING_SCHEMA

_ids = itertools.count(1)


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows in the landing form; omitted fields are NULL. Each row gets an event id, session,
    ingestion time and landing day derived from its event time unless given."""
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("event_id", f"e{next(_ids)}")
        r.setdefault("session_id", "s1")
        r.setdefault("ab_test_group", "control")
        r.setdefault("segment_id", "casual")
        r.setdefault("country_code", "US")
        r.setdefault("platform", "iOS")
        r.setdefault("device_type", "mobile")
        ts = r.get("event_timestamp")
        r.setdefault("ingestion_timestamp", ts)
        r.setdefault("landing_date", ts[:10] if ts else "2026-01-01")
        full.append(tuple(r.get(f.name) for f in LANDING_SCHEMA.fields))
    return spark.createDataFrame(full, LANDING_SCHEMA)


def ts(day: int, hh: int = 12, mm: int = 0, ss: int = 0, month: int = 1) -> str:
    return f"2026-{month:02d}-{day:02d}T{hh:02d}:{mm:02d}:{ss:02d}Z"
