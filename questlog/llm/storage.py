"""Helpers for steps over whole tables: storing what several steps read, carrying rows along."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from questlog.sources.workspace import new_run_dir


def stored(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    The files are on storage that every executor sees, so a lost executor costs only the tasks
    it was running, and the plan that made the table is not repeated by its readers.
    With ``rows_per_file``, very large rows are spread over files of so many.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_and(docs: DataFrame, columns: str) -> StructType:
    """Schema of rows of ``docs`` carried in a column ``row``, whatever their columns are called,
    beside new ``columns``."""
    return StructType([StructField("row", docs.schema), *StructType.fromDDL(columns).fields])
