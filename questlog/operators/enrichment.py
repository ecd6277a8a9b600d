"""Enrichment and audits of purchases and sessions from business rules.

These add derived columns next to what the client reported and never overwrite it: expected
local prices from the rates table, expected catalog prices after discount, the true purchase
order and running spend, and per-user session order. Lookups are joined on exact keys; they
are small reference tables, so Spark broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.rounding import money
from questlog.operators.ordering import number_within, time_slice

CURRENCY_FALLBACK = "USD"
COINS_PER_DOLLAR = 100
LOCAL_PRICE_TOLERANCE = "0.01"
CATALOG_PRICE_TOLERANCE = "0.005"


def _purchases(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("event_type") == F.lit("purchase_made"))


def _expected_local(ev: DataFrame, rates: DataFrame) -> DataFrame:
    r = rates.select("country_code", F.col("currency_code").alias("_cur"),
                     F.col("rate_per_usd").cast("decimal(18,6)").alias("_rate"))
    out = _purchases(ev).join(r, "country_code", "left")
    rate = F.coalesce(F.col("_rate"), F.lit(1).cast("decimal(18,6)"))
    exact = F.round(money("price_usd") * rate, 2)
    return out.withColumns({
        "expected_currency_code": F.coalesce(F.col("_cur"), F.lit(CURRENCY_FALLBACK)),
        "_expected_local": exact,
    })


def localize_prices(ev: DataFrame, rates: DataFrame) -> DataFrame:
    """Per purchase: the country's expected currency (USD when unknown) and the expected local
    price = USD price x rate (1.0 when unknown), exact, rounded half-up to 2 places."""
    return _expected_local(ev, rates).select(
        "event_id", "country_code", "expected_currency_code",
        F.col("_expected_local").cast("double").alias("expected_price_local"))


def local_price_audit(ev: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchases whose reported currency or local price disagrees with the rates table (more
    than 0.01 apart; a NULL counts as a disagreement)."""
    out = _expected_local(ev, rates)
    currency_off = ~F.coalesce(
        F.col("local_currency_code") == F.col("expected_currency_code"), F.lit(False))
    gap = F.abs(money("price_local_currency") - F.col("_expected_local"))
    price_off = ~F.coalesce(gap <= F.lit(LOCAL_PRICE_TOLERANCE).cast("decimal(10,4)"),
                            F.lit(False))
    return out.filter(currency_off | price_off).select(
        "event_id", "country_code", "local_currency_code", "expected_currency_code",
        "price_local_currency", F.col("_expected_local").cast("double").alias(
            "expected_price_local"))


def _expected_catalog(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    c = catalog.select(
        "product_id", F.col("product_name").alias("catalog_name"),
        F.col("product_category").alias("catalog_category"),
        F.col("list_price_usd").cast("decimal(18,4)").alias("_list"))
    out = _purchases(ev).join(c, "product_id", "left")
    discount = F.coalesce(money("discount_percentage"), F.lit(0).cast("decimal(38,4)"))
    expected = F.round(F.col("_list") * (F.lit(1) - discount), 2)
    return out.withColumn("_expected", expected)


def price_from_catalog(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per purchase: catalog name and category, expected USD price = list price x (1 -
    discount) rounded half-up to 2 places, and coins granted (whole cents of that price)."""
    return _expected_catalog(ev, catalog).select(
        "event_id", "product_id", "catalog_name", "catalog_category",
        F.col("_expected").cast("double").alias("expected_price_usd"),
        (F.col("_expected") * COINS_PER_DOLLAR).cast("bigint").alias("coins_granted"))


def catalog_price_audit(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchases of products unknown to the catalog, or whose USD price is more than 0.005 from
    the catalog price after discount (a NULL price included)."""
    out = _expected_catalog(ev, catalog)
    gap = F.abs(money("price_usd") - F.col("_expected"))
    reason = (
        F.when(F.col("_list").isNull(), F.lit("unknown_product"))
        .when(~F.coalesce(gap <= F.lit(CATALOG_PRICE_TOLERANCE).cast("decimal(10,4)"),
                          F.lit(False)), F.lit("price_mismatch"))
    )
    return out.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "event_id", "product_id", "price_usd",
        F.col("_expected").cast("double").alias("expected_price_usd"), "reason")


def purchase_history(ev: DataFrame) -> DataFrame:
    """Per purchase: its number in the user's time order (ties: event id), whether it is truly
    the first, and running spend up to and including it (2 places). The client flag is
    ignored."""
    buys = _purchases(ev).select("event_id", "user_id", "event_timestamp",
                                 time_slice("event_timestamp").alias("_slice"),
                                 money("price_usd").alias("_price"))
    out = number_within(buys, "user_id", "_slice",
                        [F.col("event_timestamp"), F.col("event_id")], "purchase_number",
                        running_sum_of=F.col("_price"), running_col="_spend")
    return out.select(
        "event_id", "user_id", "purchase_number",
        (F.col("purchase_number") == 1).alias("true_first_purchase"),
        F.round(F.col("_spend"), 2).cast("double").alias("running_spend_usd"))


def session_history(ev: DataFrame) -> DataFrame:
    """Per (session, user): start time, its number in the user's order of starts (ties:
    session id), days since the user's earliest reported install (at least 0; NULL without
    one), and days since the previous session's day (0 for the first)."""
    sessions = ev.groupBy("session_id", "user_id").agg(
        F.min("event_timestamp").alias("session_start_time"),
        F.min("event_date").alias("_day"))
    sessions = sessions.withColumn("_slice", time_slice("session_start_time"))
    numbered = number_within(sessions, "user_id", "_slice",
                             [F.col("session_start_time"), F.col("session_id")], "session_number")

    # One row per active day of a user: the previous active day is a short per-user window.
    days = sessions.groupBy("user_id", "_day").agg(
        F.min(F.struct("session_start_time", "session_id")).alias("_first")).withColumn(
        "_prev_day", F.lag("_day").over(Window.partitionBy("user_id").orderBy("_day")))
    installs = (
        ev.filter((F.col("event_type") == F.lit("session_start"))
                  & F.col("install_date").isNotNull())
        .groupBy("user_id").agg(F.min("install_date").alias("_install"))
    )
    out = numbered.join(days, ["user_id", "_day"]).join(installs, "user_id", "left")
    first_of_day = F.struct("session_start_time", "session_id") == F.col("_first")
    since_last = F.when(first_of_day & F.col("_prev_day").isNotNull(),
                        F.datediff("_day", "_prev_day")).otherwise(F.lit(0))
    return out.select(
        "session_id", "user_id", "session_start_time", "session_number",
        F.when(F.col("_install").isNotNull(),
               F.greatest(F.datediff("_day", "_install"), F.lit(0))).alias("days_since_install"),
        since_last.cast("int").alias("days_since_last_session"),
    )
