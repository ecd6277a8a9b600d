"""Runnable jobs: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet`` (see
``questlog.plans.tables``). Each job reads whole tables, builds its result lazily and returns
the DataFrame; nothing is collected. Jobs that must write (loads, maintenance, streams) write
into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import (
    churn,
    enrichment,
    growth,
    maintenance,
    models,
    monitoring,
    quality,
)
from questlog.operators.cleaning import clean_events, rejected_rows
from questlog.plans import daily, ingest, marts
from questlog.plans import tables as t
from questlog.schema import EVENT_COLUMNS, EVENT_PARTITION_COLUMNS, LANDING_DAY_COLUMN
from questlog.sources import event_table
from questlog.sources.workspace import folders_side_by_side, new_run_dir, written


# --- models ---------------------------------------------------------------------------------

def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.sessions(spark, data_dir)


def experiment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.assignments(spark, data_dir)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_active_users(t.sessions(spark, data_dir))


def daily_active_users_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_active_users(t.sessions(spark, data_dir), by="platform")


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.active_user_days(t.sessions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cohort_retention(t.sessions(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.retention_curve(models.cohort_retention(t.sessions(spark, data_dir)))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = t.events(spark, data_dir)
    return models.daily_revenue(ev, models.daily_active_users(models.session_metrics(ev)))


def first_time_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.first_time_payers(t.events(spark, data_dir))


def level_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.level_funnel(t.events(spark, data_dir))


def level_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.level_dropoff(t.events(spark, data_dir))


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = t.events(spark, data_dir)
    return models.ab_test_results(models.experiment_assignments(ev), ev)


def ab_test_results_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = t.events(spark, data_dir)
    return models.ab_test_results(models.experiment_assignments(ev), ev, by=("segment_id",))


def ab_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ab_lift(ab_test_results(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = t.events(spark, data_dir)
    return models.user_profiles(models.session_metrics(ev), ev)


def acquisition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.acquisition_summary(user_profiles(spark, data_dir))


def operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.operations_summary(daily_active_users(spark, data_dir))


def revenue_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenue_by_country_day(t.events(spark, data_dir))


def ad_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ad_revenue_daily(t.events(spark, data_dir))


def product_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.product_revenue_daily(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "product_catalog"))


def powerup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.powerup_outcomes(t.events(spark, data_dir))


def purchase_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.purchase_lead_up(t.events(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = t.events(spark, data_dir)
    return models.revenue_reconciliation(models.session_metrics(ev), ev)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_daily_active_users(t.sessions(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_session_duration_quantiles(t.sessions(spark, data_dir))


# --- enrichment and audits ------------------------------------------------------------------

def localize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.localize_prices(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "country_rates"))


def local_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.local_price_audit(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "country_rates"))


def price_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.price_from_catalog(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "product_catalog"))


def catalog_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.catalog_price_audit(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "product_catalog"))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.purchase_history(t.events(spark, data_dir))


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.session_history(t.events(spark, data_dir))


# --- quality checks -------------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(t.events(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = t.events(spark, data_dir)
    sessions = models.session_metrics(ev)
    profiles = models.user_profiles(sessions, ev)
    return quality.check_unique_keys({
        "events": (ev, "event_id"),
        "sessions": (sessions, "session_id"),
        "user_profiles": (profiles, "user_id"),
    })


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(t.events(spark, data_dir))


def check_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_purchase_prices(t.events(spark, data_dir))


def check_currency_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_currency_country(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "country_rates"))


def check_ad_reward_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ad_reward_balance(t.events(spark, data_dir))


def check_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_session_duration(t.events(spark, data_dir))


def check_first_purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_first_purchase_flag(t.events(spark, data_dir))


def check_session_before_install(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_session_before_install(t.events(spark, data_dir))


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_quality_suite(
        t.events(spark, data_dir), t.read_table(spark, data_dir, "quality_rules"))


# --- growth ---------------------------------------------------------------------------------

def weekly_player_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per week that are new, stayed, came back or lapsed."""
    days = models.active_user_days(t.sessions(spark, data_dir))
    return growth.weekly_player_flow(written(days, "active-days"))


def lifetime_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per player by days since install, per install week and acquisition source."""
    ev = t.events(spark, data_dir).select(*growth.VALUE_COLUMNS)
    return growth.lifetime_value_curve(written(ev, "events"))


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each arm differs from control by more than chance."""
    ev = t.events(spark, data_dir)
    return growth.experiment_significance(models.experiment_assignments(ev), ev)


# The day whose players are scored by default.
SCORING_DATE = "2026-06-07"


def churn_risk_scores(spark: SparkSession, data_dir: str,
                      scoring_date: str = SCORING_DATE) -> DataFrame:
    """Train a churn model on behaviour up to ``scoring_date``, store it, score every player
    with the stored model and add what became of them."""
    sessions = written(churn.dated_sessions(t.events(spark, data_dir), scoring_date), "sessions")
    model = new_run_dir(spark, "churn-model")
    churn.train(sessions.where("known"), scoring_date, model)
    scores = churn.score(sessions.where("known"), scoring_date, model)
    return churn.with_outcome(scores, sessions.where("NOT known"), scoring_date)


# --- load monitoring ------------------------------------------------------------------------

# The expected landing days of the event span.
SPAN_START, SPAN_END = "2026-02-02", "2026-06-21"


def partition_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.partition_readiness(
        t.read_table(spark, data_dir, "landing_files"),
        monitoring.date_spine(spark, SPAN_START, SPAN_END))


def volume_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.volume_drop_alerts(
        t.read_table(spark, data_dir, "landing_files"),
        monitoring.date_spine(spark, SPAN_START, SPAN_END))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.event_type_counts(t.events(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.date_coverage(t.events(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.ingest_audit(t.raw_events(spark, data_dir))


def rejected_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed rows that fail validation into their own folder, away from the
    event table, and return what was quarantined."""
    quarantine = new_run_dir(spark, "quarantine")
    raw = t.raw_events(spark, data_dir)
    monitoring.quarantine_rejected(raw, quarantine)
    # With the schema given, a quarantine that stayed empty reads as no rows.
    return monitoring.rejected_event_rows(
        spark.read.schema(rejected_rows(raw).schema).parquet(quarantine))


def duplicate_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.duplicate_event_copies(t.raw_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.late_arrival_report(t.raw_events(spark, data_dir))


def dedup_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.dedup_count_comparison(spark, t.raw_events(spark, data_dir))


# --- loads, tables and maintenance ------------------------------------------------------------

def player_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest account's events in order."""
    ev = t.events(spark, data_dir)
    return models.player_event_timeline(ev, models.busiest_user(ev))


def player_sessions_lookup(spark: SparkSession, data_dir: str,
                           user_id: str | None = None) -> DataFrame:
    """One player's sessions, from a stored session table of all players clustered by user.

    Without ``user_id`` it is the player with the most events (ties: the smallest id). The id is
    a plain value in the filter, so files of other players are skipped by their statistics.
    """
    by_user = t.sessions(spark, data_dir).repartitionByRange("user_id", "session_start_time")
    stored = written(by_user.sortWithinPartitions("user_id", "session_start_time"),
                      "sessions")
    if user_id is None:
        busiest = (stored.groupBy("user_id").agg(F.sum("total_events").alias("events"))
                   .orderBy(F.desc("events"), "user_id").first())
        user_id = busiest and busiest["user_id"]
    return stored.filter(F.col("user_id") == F.lit(user_id))


def merge_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every landing day in order into a new event table, one merge per day."""
    table = new_run_dir(spark, "event-table")
    return ingest.load_days_in_order(spark, t.raw_events(spark, data_dir), table)


def landing_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table from every landed row and return it with all its columns."""
    table = new_run_dir(spark, "event-table")
    ingest.ingest(spark, t.raw_events(spark, data_dir), table, "backfill")
    return event_table.read_event_table(spark, table).select(*EVENT_COLUMNS)


def landing_day_load(spark: SparkSession, data_dir: str, run_date: str = "2026-04-18") -> DataFrame:
    """Merge one landing day into a table that holds all earlier days, and mark what it added."""
    raw = t.raw_events(spark, data_dir)
    table = new_run_dir(spark, "event-table")
    ingest.ingest(spark, raw.filter(F.col(LANDING_DAY_COLUMN) < run_date), table, "backfill")
    ingest.load_day(spark, raw.filter(F.col(LANDING_DAY_COLUMN) == run_date), run_date, table)
    return event_table.events_with_origin(spark, table, run_date).select(
        "event_id", "event_type", "event_date", "ingestion_timestamp", "added")


def _written_event_table(spark: SparkSession, data_dir: str) -> str:
    table = new_run_dir(spark, "event-table")
    event_table.overwrite_event_table(clean_events(t.raw_events(spark, data_dir), narrow=True),
                                      table)
    return table


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """File, byte and row counts per partition of the event table written by a backfill."""
    return maintenance.table_detail(spark, _written_event_table(spark, data_dir))


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views and rebuild every mart from the clean events, persisting sessions once."""
    ev = written(t.events(spark, data_dir), "events")
    published = marts.materialize_marts(spark, ev, new_run_dir(spark, "marts"))
    return marts.refresh_summary(spark, published)


def full_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 44 declared tests over events, sessions, assignments and the marts."""
    ev = written(t.events(spark, data_dir), "events")
    sessions = written(models.session_metrics(ev), "sessions")
    return marts.run_declared_tests(spark, ev, sessions,
                                    t.read_table(spark, data_dir, "country_rates"))


def daily_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily chain for the latest landing day that the listing shows, on a table already
    holding every earlier landing day."""
    raw = t.raw_events(spark, data_dir)
    listing = t.read_table(spark, data_dir, "landing_files")
    run_date = daily.latest_ready_day(raw, listing)
    table = new_run_dir(spark, "event-table")
    before = raw.filter(F.col(LANDING_DAY_COLUMN) < F.lit(run_date))
    ingest.ingest(spark, before, table, mode="backfill")
    return daily.run_daily(
        spark, run_date, raw.filter(F.col(LANDING_DAY_COLUMN) == F.lit(run_date)),
        listing, table, new_run_dir(spark, "marts"),
        t.read_table(spark, data_dir, "quality_rules"))


def compaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table as daily appends would leave it (many small files), compact it,
    and report per table version its data files and rows: compaction keeps every row."""
    fragmented = new_run_dir(spark, "event-table-fragmented")
    ev = clean_events(t.raw_events(spark, data_dir), narrow=True)
    with folders_side_by_side(spark):
        (maintenance.align_partitions(ev, spread=4)
         .write.partitionBy(*EVENT_PARTITION_COLUMNS).parquet(fragmented))
    compacted = new_run_dir(spark, "event-table-compacted")
    maintenance.compact_table(spark, fragmented, compacted)
    return maintenance.table_summary(spark, {"before": fragmented, "after": compacted})


def zorder_file_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the event table by user and time, and report per data file its rows and the
    range of user ids and event times it holds."""
    table = _written_event_table(spark, data_dir)
    clustered = new_run_dir(spark, "event-table-clustered")
    maintenance.zorder_table(spark, table, clustered)
    return maintenance.file_ranges(spark, clustered, ["user_id", "event_timestamp"])
