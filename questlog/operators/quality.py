"""Data-quality checks. Each check returns its violating rows and passes when there are none.

Generic rules (not NULL, unique, accepted values) are evaluated together: the checked columns
are unpivoted into (column, value) pairs and counted in one aggregation, so a whole rule set
costs one pass and one shuffle whatever the number of rules, and low-cardinality columns are
combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlog.functions.rounding import ratio_half_up
from questlog.operators.ordering import number_within, time_slice
from questlog.schema import AB_TEST_GROUPS, EVENT_TYPES, PLATFORMS, SEGMENTS

# Columns of staged events that must never be NULL.
NOT_NULL_EVENT_COLUMNS = (
    "event_id", "event_type", "user_id", "session_id", "event_timestamp", "segment_id",
    "ab_test_group", "country_code",
)

# Allowed values of the categorical columns of staged events.
ACCEPTED_EVENT_VALUES = {
    "event_type": EVENT_TYPES,
    "segment_id": SEGMENTS,
    "ab_test_group": AB_TEST_GROUPS,
    "platform": PLATFORMS,
}

MAX_SESSION_SECONDS = 86400


def _is_purchase() -> Column:
    return F.col("event_type") == F.lit("purchase_made")


def check_not_null(ev: DataFrame, columns: Sequence[str] = NOT_NULL_EVENT_COLUMNS,
                   key: str = "event_id") -> DataFrame:
    """One row per (column, key) where the column is NULL. Empty text is not NULL."""
    hits = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return ev.select(
        F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("column_name"), F.col(key))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def check_unique_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated key values across several tables: ``{table_name: (df, key_column)}``."""
    parts = [
        check_unique(df, key).select(F.lit(name).alias("table_name"),
                                     F.col("key_value").cast("string"), "n_rows")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(ev: DataFrame,
                          accepted: Mapping[str, Sequence[str]] = ACCEPTED_EVENT_VALUES
                          ) -> DataFrame:
    """One row per (column, value) outside the column's allowed list, with the number of rows.
    Comparison is exact; NULL passes."""
    outside = F.array(*[
        F.when(~F.col(c).isin(*vals), F.struct(F.lit(c).alias("column_name"),
                                               F.col(c).cast("string").alias("value")))
        for c, vals in accepted.items()
    ])
    return (
        ev.select(F.explode(F.filter(outside, lambda x: x.isNotNull())).alias("_v"))
        .groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_purchase_prices(ev: DataFrame) -> DataFrame:
    """Purchases with a local price of zero or less (a NULL price passes)."""
    return ev.filter(_is_purchase() & (F.col("price_local_currency") <= 0)).select(
        "transaction_id", "price_local_currency", "local_currency_code", "discount_percentage")


def allowed_currency_keys(rates: DataFrame) -> DataFrame:
    """(country, currency) keys with which a purchase passes the currency check.

    A purchase passes when some rate pair does not contradict it: its country is NULL or equal
    to the pair's, and its currency is NULL or equal to the pair's. So every pair passes, as do
    (pair country, NULL), (NULL, pair currency) and (NULL, NULL) when there is any pair. The
    keys stay as small as the rates table, and matching them is a NULL-safe equi-join.
    """
    pairs = rates.select(F.col("country_code").alias("_c"), F.col("currency_code").alias("_k"))
    null_s = F.lit(None).cast(T.StringType())
    return (
        pairs
        .unionByName(pairs.select("_c", null_s.alias("_k")))
        .unionByName(pairs.select(null_s.alias("_c"), "_k"))
        .unionByName(pairs.select(null_s.alias("_c"), null_s.alias("_k")))
        .distinct()
    )


def check_currency_country(ev: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchases whose (country, currency) contradicts every pair of the rates table."""
    keys = allowed_currency_keys(rates)
    buys = ev.filter(_is_purchase())
    cond = (buys["country_code"].eqNullSafe(keys["_c"])
            & buys["local_currency_code"].eqNullSafe(keys["_k"]))
    return buys.join(keys, cond, "left_anti").select(
        "transaction_id", "country_code", "local_currency_code")


def check_ad_reward_balance(ev: DataFrame) -> DataFrame:
    """Completed, rewarded ads after which the currency balance went down."""
    bad = (
        (F.col("event_type") == F.lit("ad_watched")) & F.col("completed")
        & F.col("reward_granted") & (F.col("currency_after") < F.col("currency_before"))
    )
    return ev.filter(bad).select("event_id", "user_id", "currency_before", "currency_after",
                                 "reward_value", "reward_granted")


def check_session_duration(ev: DataFrame, max_seconds: int = MAX_SESSION_SECONDS) -> DataFrame:
    """(session, user) pairs whose first and last events are more than ``max_seconds`` apart."""
    out = ev.groupBy("session_id", "user_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
    ).withColumn(
        "duration_seconds",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("bigint"))
    return out.filter(F.col("duration_seconds") > max_seconds).select(
        "session_id", "user_id", "session_start", "session_end", "duration_seconds",
        ratio_half_up(F.col("duration_seconds"), F.lit(3600), 2).alias("duration_hours"),
        "total_events",
    )


def check_first_purchase_flag(ev: DataFrame) -> DataFrame:
    """Purchases whose client first-purchase flag disagrees with the user's purchase order.

    Every purchase of a user with several true flags is reported
    (``multiple_first_purchase_flags``); otherwise the user's earliest purchase (ties: smallest
    event id) is reported when its flag is false (``first_purchase_not_flagged``).
    """
    buys = ev.filter(_is_purchase()).select(
        "event_id", "user_id", "transaction_id", "event_timestamp", "is_first_purchase",
        time_slice("event_timestamp").alias("_slice"))
    per_user = buys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count(F.when(F.col("is_first_purchase"), 1)).alias("first_purchase_flag_count"),
    )
    ranked = number_within(buys, "user_id", "_slice",
                           [F.col("event_timestamp"), F.col("event_id")], "purchase_rank")
    out = ranked.join(per_user, "user_id")
    violation = (
        F.when(F.col("first_purchase_flag_count") > 1, F.lit("multiple_first_purchase_flags"))
        .when((F.col("purchase_rank") == 1) & ~F.col("is_first_purchase"),
              F.lit("first_purchase_not_flagged"))
    )
    return out.withColumn("violation_type", violation).filter(
        F.col("violation_type").isNotNull()).select(
        "event_id", "user_id", "transaction_id", "event_timestamp", "is_first_purchase",
        "purchase_rank", "total_purchases", "first_purchase_flag_count", "violation_type")


def check_session_before_install(ev: DataFrame) -> DataFrame:
    """Sessions whose first day precedes the user's earliest reported install date."""
    sessions = ev.groupBy("session_id", "user_id").agg(F.min("event_date").alias("session_date"))
    installs = (
        ev.filter((F.col("event_type") == F.lit("session_start"))
                  & F.col("install_date").isNotNull())
        .groupBy("user_id").agg(F.min("install_date").alias("install_date"))
    )
    out = sessions.join(installs, "user_id").filter(
        F.col("session_date") < F.col("install_date"))
    return out.select(
        "session_id", "user_id", "session_date", "install_date",
        F.datediff("install_date", "session_date").alias("days_before_install"),
    ).distinct()


# --- rule sets --------------------------------------------------------------------------------

def _value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """(column_name, value, n) for every value of every listed column, NULL included."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return (
        df.select(F.explode(pairs).alias("_p"))
        .groupBy("_p.column_name", "_p.value").agg(F.count(F.lit(1)).alias("n"))
    )


def evaluate_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Failures of each rule of ``rules`` over ``df``.

    ``rules`` has ``rule_id, rule_type, column_name, accepted_values``. Failures are: for
    ``not_null`` the rows whose column is NULL; for ``unique`` the distinct non-NULL values on
    more than one row; for ``accepted_values`` the distinct non-NULL values outside the list
    (exact comparison). The rules table is configuration, so its column names are read once to
    know which columns to unpivot; the data itself is never collected.
    """
    columns = sorted({r["column_name"] for r in rules.select("column_name").distinct().collect()
                      if r["column_name"] in df.columns})
    counts = _value_counts(df, columns)
    # The large side is joined inner, so it is never dealt out by its few column names; rules
    # without any value come back in the last step.
    joined = counts.join(rules, "column_name")
    is_null = F.col("value").isNull() & F.col("n").isNotNull()
    outside = ~F.coalesce(F.array_contains("accepted_values", F.col("value")), F.lit(False))
    fail = (
        F.when(F.col("rule_type") == "not_null", F.when(is_null, F.col("n")))
        .when(F.col("rule_type") == "unique",
              F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.lit(1)))
        .when(F.col("rule_type") == "accepted_values",
              F.when(F.col("value").isNotNull() & outside, F.lit(1)))
    )
    found = joined.groupBy("rule_id").agg(F.sum(fail).alias("_n"))
    out = rules.join(found, "rule_id", "left").select(
        "rule_id", "rule_type", "column_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("failures"))
    return out.withColumn("passed", F.col("failures") == 0)


def run_quality_suite(ev: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule: ``rule_id, rule_type, column_name, failures, passed``."""
    return evaluate_rules(ev, rules).select(
        "rule_id", "rule_type", "column_name", "failures", "passed")


class Rule(NamedTuple):
    """A generic rule on one column; ``values`` are those an ``accepted_values`` rule allows."""

    kind: str
    column: str
    values: Sequence | None = None


def count_violations(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """``(rule, failures)`` of every numbered rule that ``df`` breaks, in one scan of its columns.

    A row contributes one entry per NULL where none may be, per value outside an allowed list
    and per key that must be unique, so clean rows cost one entry per unique column. Failures
    count as in ``evaluate_rules``.
    """
    entries = []
    for number, (kind, column, values) in rules.items():
        value = F.col(column)
        broken = {"not_null": value.isNull(), "unique": value.isNotNull(),
                  "accepted_values": ~value.isin(*(values or ()))}[kind]
        text = F.lit(None).cast("string") if kind == "not_null" else value.cast("string")
        entries.append(F.when(broken, F.struct(F.lit(number).alias("rule"), text.alias("value"))))
    groups = (df.select(F.explode(F.array_compact(F.array(*entries))).alias("_e"))
              .groupBy("_e.rule", "_e.value").agg(F.count(F.lit(1)).alias("_n")))
    numbers = {kind: [n for n, r in rules.items() if r.kind == kind]
               for kind in ("not_null", "unique")}
    failures = (F.when(F.col("rule").isin(*numbers["not_null"]), F.col("_n"))
                .when(F.col("rule").isin(*numbers["unique"]), (F.col("_n") > 1).cast("long"))
                .otherwise(F.lit(1)))
    return groups.groupBy("rule").agg(F.sum(failures).alias("failures"))
