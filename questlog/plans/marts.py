"""Publishing the model layers: staged and intermediate results as views, marts as tables.

Sessions feed four marts, so they are written once as a table and every mart reads that copy;
this also cuts the lineage, so a lost executor recomputes from the written sessions rather than
from raw events. Marts are rebuilt in full on every refresh (a late event can change any day).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from questlog.operators import models, quality
from questlog.operators.quality import Rule

MART_NAMES = ("daily_active_users", "cohort_retention", "daily_revenue", "level_funnel",
              "ab_test_results", "user_profiles")
PUBLISHED = "number long, folder string"
VIEW_NAMES = ("staged_events", "sessions", "experiment_assignments")


@dataclass(frozen=True)
class Published:
    """Where a refresh put each layer."""
    target: str
    tables: dict[str, str]
    views: tuple[str, ...]


def build_marts(ev: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """The five fact tables and the user dimension from events and (persisted) sessions."""
    assignments = models.experiment_assignments(ev)
    dau = models.daily_active_users(sessions)
    return {
        "daily_active_users": dau,
        "cohort_retention": models.cohort_retention(sessions),
        "daily_revenue": models.daily_revenue(ev, dau),
        "level_funnel": models.level_funnel(ev),
        "ab_test_results": models.ab_test_results(assignments, ev),
        "user_profiles": models.user_profiles(sessions, ev),
    }


def materialize_marts(spark: SparkSession, ev: DataFrame, target: str) -> Published:
    """Refresh every layer from the clean events ``ev`` under folder ``target``.

    A refresh builds all tables in a folder of its own. Its last step notes that folder in
    ``<target>/published``, which is where ``read_mart`` looks, so readers keep the previous
    tables until all new ones are complete, also when a refresh stops halfway. Then
    ``staged_events``, ``sessions``, ``experiment_assignments`` and the marts become temporary
    views. Earlier folders stay until they are cleared away by hand.
    """
    target = target.rstrip("/")
    number = _latest(spark, target)[0] + 1
    build = f"{target}/build-{number:06d}-{uuid.uuid4().hex[:8]}"
    tables = {"sessions": f"{build}/sessions"}
    models.session_metrics(ev).write.parquet(tables["sessions"])
    sessions = spark.read.parquet(tables["sessions"])
    for name, df in build_marts(ev, sessions).items():
        tables[name] = f"{build}/{name}"
        df.write.parquet(tables[name])

    spark.createDataFrame([(number, build)], PUBLISHED).coalesce(1).write.mode("append").parquet(
        f"{target}/published")
    ev.createOrReplaceTempView("staged_events")
    models.experiment_assignments(ev).createOrReplaceTempView("experiment_assignments")
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return Published(target, tables, VIEW_NAMES)


def _latest(spark: SparkSession, target: str) -> tuple[int, str | None]:
    """Number and folder of the last complete refresh, 0 and None before the first."""
    try:
        published = spark.read.schema(PUBLISHED).parquet(f"{target}/published")
    except AnalysisException:
        return 0, None
    last = published.orderBy(F.desc("number"), F.desc("folder")).first()
    return tuple(last) if last else (0, None)


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the last complete refresh under ``target``."""
    folder = _latest(spark, target.rstrip("/"))[1]
    if folder is None:
        raise FileNotFoundError(f"no marts have been published under {target}")
    return spark.read.parquet(f"{folder}/{name}")


def refresh_summary(spark: SparkSession, published: Published) -> DataFrame:
    """One row per published object: name, kind (view or table), location and row count."""
    schema = T.StructType([
        T.StructField("object_name", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("location", T.StringType()), T.StructField("row_count", T.LongType()),
    ])
    rows = [(v, "view", None, spark.table(v).count()) for v in published.views
            if v != "sessions"]
    rows += [(name, "table", path, spark.read.parquet(path).count())
             for name, path in published.tables.items()]
    return spark.createDataFrame(rows, schema)


# --- the declared data tests ------------------------------------------------------------------

ARMS = ("control", "treatment")

#: NULL, uniqueness and accepted-value rules of every layer.
DECLARED_RULES: dict[str, tuple[Rule, ...]] = {
    "staged_events": (
        *(Rule("not_null", c) for c in quality.NOT_NULL_EVENT_COLUMNS),
        Rule("unique", "event_id"),
        *(Rule("accepted_values", c, v) for c, v in quality.ACCEPTED_EVENT_VALUES.items())),
    "sessions": (
        *(Rule("not_null", c) for c in
          ("session_id", "user_id", "event_date", "session_duration_seconds")),
        Rule("unique", "session_id")),
    "experiment_assignments": (
        *(Rule("not_null", c) for c in ("user_id", "ab_test_group", "has_leakage")),
        Rule("accepted_values", "ab_test_group", ARMS)),
    "daily_active_users": tuple(Rule("not_null", c) for c in ("date", "country_code", "dau")),
    "cohort_retention": (
        *(Rule("not_null", c) for c in
          ("cohort_week", "days_since_install", "retention_rate_pct")),
        Rule("accepted_values", "days_since_install", models.RETENTION_DAYS)),
    "daily_revenue": tuple(Rule("not_null", c) for c in ("date", "total_revenue_usd")),
    "level_funnel": (Rule("not_null", "level_number"), Rule("unique", "level_number")),
    "ab_test_results": (Rule("not_null", "ab_test_group"), Rule("unique", "ab_test_group"),
                        Rule("accepted_values", "ab_test_group", ARMS)),
    "user_profiles": (Rule("not_null", "user_id"), Rule("unique", "user_id")),
}


def row_checks(ev: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """The violating rows of each row-level assertion on staged events."""
    return {
        "purchase_prices_positive": quality.check_purchase_prices(ev),
        "currency_matches_country": quality.check_currency_country(ev, rates),
        "ad_reward_balance_consistent": quality.check_ad_reward_balance(ev),
        "session_duration_under_24h": quality.check_session_duration(ev),
        "first_purchase_flag_consistent": quality.check_first_purchase_flag(ev),
        "no_session_before_install": quality.check_session_before_install(ev),
    }


def run_declared_tests(spark: SparkSession, ev: DataFrame, sessions: DataFrame,
                       rates: DataFrame) -> DataFrame:
    """One row per declared test: ``table_name, test_name, column_name, failures, passed``.

    The generic rules of a table are counted together in one scan of it; each row-level
    assertion adds one count. All run as a single query.
    """
    layers = {"staged_events": ev, "sessions": sessions,
              "experiment_assignments": models.experiment_assignments(ev),
              **build_marts(ev, sessions)}
    listing, counts = [], []
    for table, rules in DECLARED_RULES.items():
        numbered = dict(enumerate(rules, len(listing)))
        listing += [(i, table, r.kind, r.column) for i, r in numbered.items()]
        counts.append(quality.count_violations(layers[table], numbered))
    for name, violations in row_checks(ev, rates).items():
        counts.append(violations.agg(F.count(F.lit(1)).alias("failures"))
                      .select(F.lit(len(listing)).alias("rule"), "failures"))
        listing.append((len(listing), "staged_events", name, None))
    tests = spark.createDataFrame(
        listing, "rule int, table_name string, test_name string, column_name string")
    failures = F.coalesce("failures", F.lit(0))
    return tests.join(reduce(DataFrame.unionByName, counts), "rule", "left").select(
        "table_name", "test_name", "column_name", failures.alias("failures"),
        (failures == 0).alias("passed"))
