"""Named inputs of a data folder and the shared layers built from them.

A data folder holds ``game_events`` (landed rows with their landing day), ``landing_files``
(the object listing of the landing area) and the lookups ``country_rates``,
``product_catalog`` and ``quality_rules``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlog.operators.cleaning import clean_events
from questlog.operators.models import experiment_assignments, session_metrics
from questlog.sources.landing import read_raw_events

UTC = "UTC"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so timestamps show and truncate as the UTC instants
    clients wrote."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return utc_session(spark).read.parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed event rows, conformed to the landing schema."""
    return read_raw_events(utc_session(spark), table_path(data_dir, "game_events"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table (backfill load of every landed row)."""
    return clean_events(raw_events(spark, data_dir))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_metrics(events(spark, data_dir))


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_assignments(events(spark, data_dir))
