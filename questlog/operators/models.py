"""Analytics models over clean events: sessions, experiment assignments and the marts.

Every model is a lazy ``DataFrame -> DataFrame`` function. Money is summed as exact decimals and
rounded half-up only at the end (see ``questlog.functions.rounding``). Grouping columns keep
NULL as a value of its own, as ``groupBy`` does.

Scale notes: all aggregates are algebraic (count, sum, min, max) or distinct counts, so Spark
combines them map-side before the shuffle and a hot key (one account with a large share of all
events) never lands whole in one task. Per-user facts are aggregated to user grain before any
join, so joins pair user-grain tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.rounding import money, ratio_half_up, round_money
from questlog.functions.timeparse import week_start
from questlog.operators.ordering import number_within, time_slice
from questlog.schema import ATTRIBUTES, EVENT_TYPES

RETENTION_DAYS = (0, 1, 7, 14, 30)


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def purchases(ev: DataFrame) -> DataFrame:
    """Clean ``purchase_made`` events."""
    return ev.filter(_is("purchase_made"))


def session_metrics(ev: DataFrame) -> DataFrame:
    """One row per session and attribute combination: bounds, duration, event counts by type,
    purchase and ad revenue, and whether anything was bought.

    Sessions are the client's ``session_id``; no inactivity rule applies and no
    ``session_start`` event is required. A session crossing midnight stays one row, dated by
    its first event. A session whose attributes change splits into one row per combination.
    """
    keys = ["session_id", "user_id", *ATTRIBUTES]
    purchase, ad = _is("purchase_made"), _is("ad_watched")
    agg = ev.filter(F.col("event_type").isin(*EVENT_TYPES)).groupBy(*keys).agg(
        F.min("event_date").alias("event_date"),
        F.min("event_timestamp").alias("session_start_time"),
        F.max("event_timestamp").alias("session_end_time"),
        F.count(F.lit(1)).alias("total_events"),
        F.count(F.when(_is("level_complete"), 1)).alias("levels_completed"),
        F.count(F.when(purchase, 1)).alias("purchases_in_session"),
        F.count(F.when(ad, 1)).alias("ads_watched"),
        F.sum(F.when(purchase, money("price_usd"))).alias("_rev"),
        F.sum(F.when(ad, money("revenue_usd"))).alias("_ad_rev"),
    )
    return agg.select(
        *keys, "event_date", "session_start_time", "session_end_time",
        (F.unix_seconds("session_end_time") - F.unix_seconds("session_start_time"))
        .cast("bigint").alias("session_duration_seconds"),
        "total_events", "levels_completed", "purchases_in_session", "ads_watched",
        F.coalesce("_rev", F.lit(0)).cast("double").alias("session_revenue_usd"),
        F.coalesce("_ad_rev", F.lit(0)).cast("double").alias("ad_revenue_usd"),
        (F.col("purchases_in_session") > 0).alias("had_purchase"),
    )


def experiment_assignments(ev: DataFrame) -> DataFrame:
    """Per (user, arm, segment): first day seen, and whether the user was seen in more than one
    arm (leakage). Rows without an arm are ignored; arms are compared exactly."""
    grouped = (
        ev.filter(F.col("ab_test_group").isNotNull())
        .groupBy("user_id", "ab_test_group", "segment_id")
        .agg(F.min("event_date").alias("first_seen_in_experiment"))
    )
    # A user has at most (arms x segments) rows here, so this window is small per user.
    by_user = Window.partitionBy("user_id")
    return grouped.withColumn(
        "has_leakage",
        F.min("ab_test_group").over(by_user) != F.max("ab_test_group").over(by_user),
    ).select("user_id", "ab_test_group", "segment_id", "first_seen_in_experiment", "has_leakage")


def daily_active_users(sessions: DataFrame, by: Sequence[str] | str = ("country_code",)) -> DataFrame:
    """Per session start day and ``by`` columns: active users, sessions, paying users, mean
    session length (2 places) and unrounded session-dated purchase and ad revenue."""
    by = [by] if isinstance(by, str) else list(by)
    out = sessions.groupBy(F.col("event_date").alias("date"), *by).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct(F.when(F.col("had_purchase"), F.col("user_id"))).alias("paid_users"),
        F.sum("session_duration_seconds").alias("_dur"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(money("session_revenue_usd")).alias("_rev"),
        F.sum(money("ad_revenue_usd")).alias("_ad_rev"),
    )
    return out.select(
        "date", *by, "dau", "total_sessions", "paid_users",
        ratio_half_up(F.col("_dur"), F.col("_rows"), 2).alias("avg_session_duration_seconds"),
        F.col("_rev").cast("double").alias("total_revenue_usd"),
        F.col("_ad_rev").cast("double").alias("total_ad_revenue_usd"),
    )


def active_user_days(sessions: DataFrame) -> DataFrame:
    """Distinct (user, day) pairs on which the user started a session."""
    return sessions.select("user_id", F.col("event_date").alias("activity_date")).distinct()


def cohort_retention(sessions: DataFrame, days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Exact-day retention by weekly cohort of first session date.

    A user is retained at offset N when some session starts exactly N days after their first
    session day. Cells without retained users are absent; the cohort size counts every cohort
    member whatever their age.
    """
    user_days = active_user_days(sessions)
    # One row per active day of a user, so this window is bounded by calendar days.
    first = user_days.withColumn(
        "_day0", F.min("activity_date").over(Window.partitionBy("user_id")))
    offsets = first.select(
        week_start("_day0").alias("cohort_week"),
        F.datediff("activity_date", "_day0").alias("days_since_install"),
    ).filter(F.col("days_since_install").isin(*days))
    cells = offsets.groupBy("cohort_week", "days_since_install").agg(
        F.count(F.lit(1)).alias("retained_users"))
    # Every user has exactly one day-0 row, so the day-0 cell is the cohort size.
    size = F.max(F.when(F.col("days_since_install") == 0, F.col("retained_users"))).over(
        Window.partitionBy("cohort_week"))
    return cells.select(
        "cohort_week",
        F.col("days_since_install").cast("int").alias("days_since_install"),
        size.alias("cohort_size"),
        "retained_users",
    ).select(
        "cohort_week", "days_since_install", "cohort_size", "retained_users",
        ratio_half_up(F.col("retained_users") * 100, F.col("cohort_size"), 2)
        .alias("retention_rate_pct"),
    )


def daily_revenue(ev: DataFrame, dau: DataFrame) -> DataFrame:
    """Per purchase day: payers, transactions, revenue (2 places), revenue per payer and per
    active user (4 places) and payers with a single positive purchase that day.

    Purchases are dated by their own event date; active users come from ``dau`` (session start
    day) summed over its rows, so ``arpu`` is NULL on a day without session starts.
    """
    user_day = purchases(ev).groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(money("price_usd")).alias("_rev"),
    )
    day = user_day.groupBy(F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("paying_users"),
        F.sum("_n").alias("transaction_count"),
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"),
        F.count(F.when((F.col("_n") == 1) & (F.col("_rev") > 0), 1)).alias("new_payers"),
    )
    active = dau.groupBy("date").agg(F.sum("dau").alias("_dau"))
    rounded = F.round(F.col("_rev"), 2)
    return day.join(active, "date", "left").select(
        "date", "paying_users",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        round_money(F.col("_rev"), 2).alias("total_revenue_usd"),
        ratio_half_up(F.col("_rev"), F.col("paying_users"), 4, num_scale=4).alias("arppu"),
        "new_payers",
        ratio_half_up(rounded, F.col("_dau"), 4, num_scale=2).alias("arpu"),
    )


def first_time_payers(ev: DataFrame) -> DataFrame:
    """Per day, users whose first purchase (earliest time, then smallest event id) fell on it."""
    w = Window.partitionBy("user_id").orderBy("event_timestamp", "event_id")
    first = (
        purchases(ev).select("user_id", "event_id", "event_timestamp", "event_date")
        .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    )
    return first.groupBy(F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("first_time_payers"))


def level_funnel(ev: DataFrame) -> DataFrame:
    """Per level: completions, distinct players, mean attempts, time and stars (2 places), and
    the share of completions with a mid-level booster purchase."""
    def mean(col):
        return ratio_half_up(F.sum(col), F.count(col), 2)

    mid = F.count(F.when(F.col("boosters_purchased_mid_level"), 1))
    return ev.filter(_is("level_complete")).groupBy("level_number", "level_id").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_distinct("user_id").alias("unique_players"),
        mean("attempt_number").alias("avg_attempts_to_complete"),
        mean("time_to_complete_seconds").alias("avg_time_seconds"),
        mean("stars_earned").alias("avg_stars"),
        mid.alias("mid_level_purchases"),
        ratio_half_up(mid * 100, F.count(F.lit(1)), 2).alias("booster_purchase_rate_pct"),
    )


def level_dropoff(ev: DataFrame) -> DataFrame:
    """Per level: players, players of the next level, and 1 - next / players (4 places,
    negative when more players complete the next level; NULL when it has no completions)."""
    players = (
        ev.filter(_is("level_complete") & F.col("level_number").isNotNull())
        .groupBy("level_number").agg(F.count_distinct("user_id").alias("players"))
    )
    nxt = players.select(
        (F.col("level_number") - 1).alias("level_number"),
        F.col("players").alias("next_level_players"))
    out = players.join(nxt, "level_number", "left")
    return out.select(
        F.col("level_number").cast("int").alias("level_number"), "players", "next_level_players",
        ratio_half_up(F.col("players") - F.col("next_level_players"), F.col("players"), 4)
        .alias("dropoff_rate"),
    )


def _user_spend(ev: DataFrame) -> DataFrame:
    return purchases(ev).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_purchases"), F.sum(money("price_usd")).alias("_spend"))


def ab_test_results(assignments: DataFrame, ev: DataFrame,
                    by: Sequence[str] = ()) -> DataFrame:
    """Per arm (and ``by`` columns): users, converters, conversion rate (4 places), revenue per
    user (4 places) and total revenue (2 places), without users seen in several arms.

    A user converts with any purchase at any time. Without ``by`` each (user, arm) counts once
    even if the user has several segments; ``leakage_users`` (the distinct leaked users) is
    then repeated on every row.
    """
    keys = ["ab_test_group", *by]
    members = assignments.filter(~F.col("has_leakage")).select("user_id", *keys).distinct()
    joined = members.join(_user_spend(ev), "user_id", "left")
    out = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count(F.when(F.col("_purchases") > 0, 1)).alias("converted_users"),
        F.coalesce(F.sum("_spend"), F.lit(0)).alias("_rev"),
    )
    cols = [
        *keys, "total_users", "converted_users",
        ratio_half_up(F.col("converted_users") * 100, F.col("total_users"), 4)
        .alias("conversion_rate_pct"),
        ratio_half_up(F.col("_rev"), F.col("total_users"), 4, num_scale=4)
        .alias("avg_revenue_per_user"),
        round_money(F.col("_rev"), 2).alias("total_revenue_usd"),
    ]
    if not by:
        leaked = (
            assignments.filter(F.col("has_leakage"))
            .agg(F.count_distinct("user_id")).scalar()
        )
        cols.append(leaked.alias("leakage_users"))
    return out.select(*cols)


def ab_lift(results: DataFrame, control: str = "control") -> DataFrame:
    """Conversion lift of each arm over ``control``: absolute in percentage points and relative,
    both 4 places, from the rounded rates of ``results``."""
    control_rate = (
        results.filter(F.col("ab_test_group") == F.lit(control))
        .agg(F.max("conversion_rate_pct")).scalar()
    )
    arms = results.filter(~F.coalesce(F.col("ab_test_group") == F.lit(control), F.lit(False)))
    rate, base = money("conversion_rate_pct"), money(control_rate)
    return arms.select(
        "ab_test_group", "conversion_rate_pct",
        control_rate.alias("control_conversion_rate_pct"),
        F.round(rate - base, 4).cast("double").alias("absolute_lift_pct"),
        ratio_half_up((rate - base) * 10000, base * 10000, 4).alias("relative_lift"),
    )


def first_installs(ev: DataFrame) -> DataFrame:
    """Install date and acquisition of each user, from their earliest ``session_start`` that has
    an install date (ties: smallest event id)."""
    w = Window.partitionBy("user_id").orderBy("event_timestamp", "event_id")
    return (
        ev.filter(_is("session_start") & F.col("install_date").isNotNull())
        .select("user_id", "event_id", "event_timestamp", "install_date",
                "acquisition_source", "acquisition_campaign_id")
        .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        .drop("_rn", "event_id", "event_timestamp")
    )


def user_profiles(sessions: DataFrame, ev: DataFrame) -> DataFrame:
    """Per user and attribute combination: activity and spend recomputed from sessions,
    first-touch install and acquisition, and first purchase date.

    Install fields come from the user's earliest ``session_start`` that has an install date
    (ties: smallest event id), matched on the user alone; client-reported totals are ignored.
    """
    keys = ["user_id", *ATTRIBUTES]
    activity = sessions.groupBy(*keys).agg(
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.sum("session_duration_seconds").cast("bigint").alias("total_time_seconds"),
        F.sum(money("session_revenue_usd")).alias("_spend"),
        F.bool_or("had_purchase").alias("is_payer"),
    )
    first_purchase = purchases(ev).groupBy("user_id").agg(
        F.min("event_date").alias("first_purchase_date"))
    out = (activity.join(first_installs(ev), "user_id", "left")
           .join(first_purchase, "user_id", "left"))
    return out.select(
        *keys, "install_date", "acquisition_source", "acquisition_campaign_id",
        "first_seen_date", "last_seen_date", "total_sessions", "total_time_seconds",
        round_money(F.col("_spend"), 2).alias("lifetime_spend_usd"), "is_payer",
        "first_purchase_date",
    )


def acquisition_summary(profiles: DataFrame) -> DataFrame:
    """Players, payers and lifetime spend (2 places) per install week and acquisition source,
    with each user counted once."""
    users = profiles.groupBy("user_id").agg(
        F.min("install_date").alias("install_date"),
        F.min("acquisition_source").alias("acquisition_source"),
        F.bool_or("is_payer").alias("is_payer"),
        F.sum(money("lifetime_spend_usd")).alias("_spend"),
    )
    out = users.groupBy(
        week_start("install_date").alias("install_week"), "acquisition_source",
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_payer"), 1)).alias("payers"),
        F.sum("_spend").alias("_spend"),
    )
    return out.select("install_week", "acquisition_source", "users", "payers",
                      round_money(F.col("_spend"), 2).alias("lifetime_spend_usd"))


def operations_summary(dau: DataFrame) -> DataFrame:
    """Per day: active users, sessions and session-dated revenue summed over the day's rows,
    and paid users / active users as a fraction (4 places)."""
    out = dau.groupBy("date").agg(
        F.sum("dau").alias("dau"),
        F.sum("total_sessions").alias("total_sessions"),
        F.sum(money("total_revenue_usd")).alias("_rev"),
        F.sum("paid_users").alias("_paid"),
    )
    return out.select(
        "date", F.col("dau").cast("bigint").alias("dau"),
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("_rev").cast("double").alias("total_revenue_usd"),
        ratio_half_up(F.col("_paid"), F.col("dau"), 4).alias("paid_user_ratio"),
    )


def retention_curve(retention: DataFrame) -> DataFrame:
    """Retention per day offset over all cohorts: retained users over the total size of all
    cohorts that have a day-0 row, as a percentage (2 places)."""
    total = (
        retention.filter(F.col("days_since_install") == 0)
        .agg(F.sum("cohort_size")).scalar()
    )
    out = retention.groupBy("days_since_install").agg(
        F.sum("retained_users").alias("retained_users"))
    return out.select(
        "days_since_install", F.col("retained_users").cast("bigint").alias("retained_users"),
        total.cast("bigint").alias("total_cohort_users"),
        ratio_half_up(F.col("retained_users") * 100, total, 2).alias("retention_rate_pct"),
    )


def revenue_by_country_day(ev: DataFrame) -> DataFrame:
    """Purchase revenue (2 places), transactions and paying users per purchase day and country."""
    out = purchases(ev).groupBy(F.col("event_date").alias("date"), "country_code").agg(
        F.count_distinct("user_id").alias("paying_users"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.sum(money("price_usd")), F.lit(0)).alias("_rev"),
    )
    return out.select("date", "country_code", "paying_users", "transaction_count",
                      round_money(F.col("_rev"), 2).alias("total_revenue_usd"))


def ad_revenue_daily(ev: DataFrame) -> DataFrame:
    """Ad views, completions, completion rate (2 places) and unrounded ad income per day, ad
    network and format."""
    done = F.count(F.when(F.col("completed"), 1))
    out = ev.filter(_is("ad_watched")).groupBy(
        F.col("event_date").alias("date"), "ad_network", "ad_format",
    ).agg(
        F.count(F.lit(1)).alias("ads"),
        done.alias("completed_ads"),
        F.coalesce(F.sum(money("revenue_usd")), F.lit(0)).alias("_rev"),
    )
    return out.select(
        "date", "ad_network", "ad_format", "ads", "completed_ads",
        ratio_half_up(F.col("completed_ads") * 100, F.col("ads"), 2).alias("completion_rate_pct"),
        F.col("_rev").cast("double").alias("revenue_usd"),
    )


def product_revenue_daily(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales per purchase day and product, with the catalog's category: transactions, buyers
    and revenue (2 places)."""
    sales = purchases(ev).groupBy(F.col("event_date").alias("date"), "product_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum(money("price_usd")), F.lit(0)).alias("_rev"),
    )
    categories = catalog.select("product_id", "product_category")
    out = sales.join(categories, "product_id", "left")
    return out.select("date", "product_id", "product_category", "transaction_count", "buyers",
                      round_money(F.col("_rev"), 2).alias("total_revenue_usd"))


def revenue_reconciliation(sessions: DataFrame, ev: DataFrame) -> DataFrame:
    """Per day: purchase revenue dated by session start against revenue dated by purchase time,
    and their difference (unrounded)."""
    by_session = sessions.groupBy(F.col("event_date").alias("date")).agg(
        F.sum(money("session_revenue_usd")).alias("_s"))
    by_event = purchases(ev).groupBy(F.col("event_date").alias("date")).agg(
        F.coalesce(F.sum(money("price_usd")), F.lit(0)).alias("_e"))
    out = by_session.join(by_event, "date", "full")
    s, e = F.coalesce("_s", F.lit(0)), F.coalesce("_e", F.lit(0))
    return out.select(
        "date",
        s.cast("double").alias("session_dated_revenue_usd"),
        e.cast("double").alias("event_dated_revenue_usd"),
        (s - e).cast("double").alias("difference_usd"),
    )


def approx_daily_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active users per session start day and country (HyperLogLog++ with
    relative standard deviation ``rsd``), with exact session counts.

    Users and sessions are made distinct as rows of their own. In one aggregation with a distinct
    count, Spark would keep a sketch of 13 KB for every session.
    """
    ids = F.explode(F.array(F.struct("user_id", F.lit(None).cast("string").alias("session_id")),
                            F.struct(F.lit(None).cast("string").alias("user_id"), "session_id")))
    return (sessions.select(F.col("event_date").alias("date"), "country_code", ids.alias("id"))
            .select("date", "country_code", "id.*").distinct()
            .groupBy("date", "country_code").agg(
                F.approx_count_distinct("user_id", rsd).cast("bigint").alias("dau_estimate"),
                F.count("session_id").alias("total_sessions")))


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile session length per session start day;
    rank error at most ``n / accuracy``."""
    q = F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    out = sessions.groupBy(F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return out.select(
        "date", "sessions",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_seconds"),
        F.col("_q")[2].cast("bigint").alias("p99_seconds"),
    )


def powerup_outcomes(ev: DataFrame) -> DataFrame:
    """Per power-up: uses, players, coins spent and how the level ended after the use.

    The completion rate (2 places) counts only uses after which the level was completed or
    failed; it is NULL when there are none.
    """
    outcome = F.col("outcome_after_use")
    out = ev.filter(_is("powerup_used")).groupBy("powerup_id").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("user_id").alias("players"),
        F.coalesce(F.sum("powerup_cost_coins"), F.lit(0)).cast("bigint").alias("coins_spent"),
        F.count(F.when(outcome == "level_complete", 1)).alias("completed_uses"),
        F.count(F.when(outcome == "level_fail", 1)).alias("failed_uses"),
    )
    ended = F.col("completed_uses") + F.col("failed_uses")
    return out.withColumn("completion_rate_pct",
                          ratio_half_up(F.col("completed_uses") * 100, ended, 2))


def purchase_lead_up(ev: DataFrame) -> DataFrame:
    """For each purchase, what the player did earlier in that session: levels, ads and power-ups
    so far, and the event directly before (time order, ties by event id).

    A session's events are counted hour by hour, and each hour starts from the totals of the
    hours before it, so a session that never ends is not sorted in one task.
    """
    session = ["session_id", "user_id"]
    counted = {"levels_before": "level_complete", "ads_before": "ad_watched",
               "powerups_before": "powerup_used"}
    timed = ev.select(*session, "event_id", "event_type", "event_timestamp", "purchase_context",
                      F.date_trunc("hour", "event_timestamp").alias("_hour"))
    event = F.struct("event_timestamp", "event_id", "event_type")
    earlier = (Window.partitionBy(*session, "_hour").orderBy("event_timestamp", "event_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    within = timed.withColumns({
        **{name: F.count(F.when(_is(kind), 1)).over(earlier) for name, kind in counted.items()},
        "_previous": F.last(event).over(earlier),
    }).filter(_is("purchase_made"))

    hours = timed.groupBy(*session, "_hour").agg(
        F.max(event).alias("_last"),
        *[F.count(F.when(_is(kind), 1)).alias(f"_{name}") for name, kind in counted.items()])
    before = (Window.partitionBy(*session).orderBy("_hour")
              .rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*session, "_hour", F.last("_last").over(before).alias("_carried"), *[
        F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in counted])

    previous = F.coalesce("_previous", "_carried")
    return within.join(hours, [*session, "_hour"]).select(
        "event_id", "user_id", "session_id", "purchase_context",
        *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in counted],
        previous["event_type"].alias("previous_event_type"),
        (F.unix_seconds("event_timestamp") - F.unix_seconds(previous["event_timestamp"]))
        .alias("seconds_since_previous"))


def busiest_user(ev: DataFrame):
    """Scalar column: the user with the most events (ties: smallest user id)."""
    counts = ev.groupBy("user_id").agg((-F.count(F.lit(1))).alias("_fewest"))
    return counts.agg(F.min(F.struct("_fewest", "user_id"))["user_id"]).scalar()


def player_event_timeline(ev: DataFrame, user_id) -> DataFrame:
    """All events of one player in time order (ties: event id), numbered from 1.

    ``user_id`` is a value or a scalar column. On a table clustered by user id the filter
    skips files by their statistics. The numbering is split by quarters of an hour, so even the
    busiest account is not sorted in one task.
    """
    target = user_id if hasattr(user_id, "_jc") else F.lit(user_id)
    mine = ev.filter(F.col("user_id") == target).select(
        "event_id", "user_id", "session_id", "event_type", "event_timestamp", "event_date",
        time_slice("event_timestamp").alias("_slice"))
    out = number_within(mine, "user_id", "_slice",
                        [F.col("event_timestamp"), F.col("event_id")], "_seq")
    return out.select("event_id", "session_id", "event_type", "event_timestamp", "event_date",
                      F.col("_seq").cast("bigint").alias("seq"))
