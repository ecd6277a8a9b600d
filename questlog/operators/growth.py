"""Growth reports: weekly player flow, lifetime value since install, and experiment significance.

Events are reduced to one row per player and week, day or experiment arm before anything is
joined, so an account with a large share of all events costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.rounding import money, ratio_half_up, round_money
from questlog.functions.timeparse import week_start
from questlog.operators.models import first_installs, purchases

VALUE_DAYS = (0, 1, 7, 14, 30)
#: Columns of the event table that ``lifetime_value_curve`` reads.
VALUE_COLUMNS = ("event_id", "user_id", "event_type", "event_timestamp", "event_date",
                 "install_date", "acquisition_source", "acquisition_campaign_id", "price_usd",
                 "revenue_usd")


def weekly_player_flow(user_days: DataFrame) -> DataFrame:
    """Per week, from the first to the last with activity: active players, of them those new,
    those who stayed from the week before and those who returned, and the players who lapsed.

    ``user_days`` has ``user_id`` and ``activity_date``. Weeks start on Monday; a week in which
    nobody played has zeros, but for those who lapsed.
    """
    weeks = user_days.select("user_id", week_start("activity_date").alias("week")).distinct()
    # One row per active week of a player, so the window is bounded by calendar weeks.
    last = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    stayed = F.col("last") == F.date_sub("week", 7)
    counts = weeks.withColumn("last", last).groupBy("week").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("last").isNull(), 1)).alias("new"),
        F.count(F.when(stayed, 1)).alias("stayed"))
    spine = weeks.agg(F.min("week").alias("a"), F.max("week").alias("b")).where(
        "a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, INTERVAL 7 DAYS)")).alias("week"))
    before = counts.select(F.date_add("week", 7).alias("week"), F.col("active").alias("before"))
    filled = (spine.join(counts, "week", "left").join(before, "week", "left")
              .na.fill(0, ["active", "new", "stayed", "before"]))
    return filled.select(
        "week", F.col("active").alias("active_players"), F.col("new").alias("new_players"),
        F.col("stayed").alias("stayed_players"),
        F.expr("active - new - stayed").alias("returned_players"),
        F.expr("before - stayed").alias("lapsed_players"))


def lifetime_value_curve(ev: DataFrame, days: Sequence[int] = VALUE_DAYS) -> DataFrame:
    """Players and their purchase and ad revenue up to N days after install, per install week,
    acquisition source and N of ``days``.

    A player counts at N only if the events span the whole time from install to N days later,
    so young cohorts do not look poor. Revenue before the stated install date counts too: some
    players install again. Players without an install date are left out.
    """
    span = ev.agg(F.min("event_date").alias("low"), F.max("event_date").alias("high"))
    low, high = span.select("low").scalar(), span.select("high").scalar()
    amount = (F.when(F.col("event_type") == "purchase_made", money("price_usd"))
              .when(F.col("event_type") == "ad_watched", money("revenue_usd")))
    income = (ev.where(F.col("event_type").isin("purchase_made", "ad_watched"))
              .groupBy("user_id", "event_date").agg(F.sum(amount).alias("amount")))
    installs = first_installs(ev).select("user_id", "install_date", "acquisition_source").where(
        F.col("install_date") >= low)
    age = F.datediff("event_date", "install_date")
    players = (installs.join(income, "user_id", "left")
               .groupBy("user_id", "install_date", "acquisition_source")
               .agg(*[F.sum(F.when(age <= n, F.col("amount"))).alias(f"by_{n}") for n in days]))
    values = F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col(f"by_{n}").alias("amount")) for n in days]))
    cells = (players.select("install_date", "acquisition_source", values.alias("at"))
             .where(F.expr("date_add(install_date, at.n)") <= high)
             .groupBy(week_start("install_date").alias("install_week"), "acquisition_source",
                      F.col("at.n").alias("days_since_install"))
             .agg(F.count(F.lit(1)).alias("players"),
                  F.coalesce(F.sum("at.amount"), F.lit(0)).alias("revenue")))
    return cells.select(
        "install_week", "acquisition_source", "days_since_install", "players",
        round_money(F.col("revenue"), 2).alias("revenue_usd"),
        ratio_half_up(F.col("revenue"), F.col("players"), 4, num_scale=4)
        .alias("revenue_per_player"))


def two_sided_p_value(z: Column) -> Column:
    """Chance that a standard normal value lies at least as far from 0 as ``z``.

    This is the complementary error function of ``x = |z| / sqrt(2)``, which Spark lacks: its
    power series for small ``x``, and for large ``x``, where one minus the series would lose its
    digits, its continued fraction.
    """
    x = F.abs(z) / math.sqrt(2)
    start = F.struct(x.alias("term"), x.alias("total"))

    def add(sum_: Column, k: Column) -> Column:
        term = sum_["term"] * 2 * x * x / (2 * k + 1)
        return F.struct(term.alias("term"), (sum_["total"] + term).alias("total"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, add, lambda s: s["total"])
    fraction = F.aggregate(F.sequence(F.lit(150), F.lit(1)), x, lambda below, k: x + k / 2 / below)
    scale = F.exp(-x * x) / math.sqrt(math.pi)
    return F.when(x < 2, 1 - 2 * scale * series).otherwise(scale / fraction)


def experiment_significance(assignments: DataFrame, ev: DataFrame,
                            control: str = "control") -> DataFrame:
    """Per arm other than ``control``: the difference to it in conversion, with its two-sided
    p-value from the pooled z-test, and in mean revenue per user, with its 95% interval.

    Users seen in several arms are left out; users without purchases count with revenue 0. What
    cannot be computed (no control users, no variance) is NULL.
    """
    members = assignments.where("NOT has_leakage").select("user_id", "ab_test_group").distinct()
    spend = purchases(ev).groupBy("user_id").agg(
        F.lit(1).alias("buyer"), F.coalesce(F.sum(money("price_usd")), F.lit(0)).alias("spend"))
    spent = F.coalesce("spend", F.lit(0))
    arms = members.join(spend, "user_id", "left").groupBy("ab_test_group").agg(
        F.count(F.lit(1)).alias("n"), F.count("buyer").alias("buyers"),
        (F.sum(spent).cast("double") / F.count(F.lit(1))).alias("mean"),
        F.var_samp(spent.cast("double")).alias("variance"))
    base = (arms.where(F.col("ab_test_group") == control)
            .agg(F.max(F.struct("n", "buyers", "mean", "variance"))).scalar())
    both = arms.where(F.col("ab_test_group") != control).withColumn("base", base).selectExpr(
        "*", "buyers / n - base.buyers / base.n AS conversion",
        "(buyers + base.buyers) / (n + base.n) AS share", "mean - base.mean AS revenue",
        "1.96D * sqrt(variance / n + base.variance / base.n) AS margin")
    error = F.expr("sqrt(share * (1 - share) * (1D / n + 1D / base.n))")
    return both.withColumn("error", error).select(
        "ab_test_group", F.col("n").alias("users"),
        F.coalesce("base.n", F.lit(0)).alias("control_users"),
        F.col("conversion").alias("conversion_difference"),
        F.when(F.col("error") > 0, two_sided_p_value(F.expr("try_divide(conversion, error)")))
        .alias("conversion_p_value"),
        F.col("revenue").alias("revenue_difference_usd"),
        F.expr("revenue - margin").alias("revenue_low_usd"),
        F.expr("revenue + margin").alias("revenue_high_usd"))
