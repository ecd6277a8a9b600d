"""The landing area: raw client events as they arrive, one folder per landing day.

Landing files are schema-inferred by the producer, so a day without purchases lacks the
purchase columns and integer fields arrive as doubles. Every reader here conforms what it reads
to the landing schema, filling absent columns with typed NULLs, so later steps see one shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from questlog.schema import LANDING_DAY_COLUMN, LANDING_SCHEMA
from questlog.sources.workspace import folders_side_by_side, written

LANDING_PARTITION = "date"
# What Spark tells of a file, in the one form that it accepts.
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Columns of the JSON copy: lists as they are, everything else as text.
_JSON_FIELDS = [
    StructField(f.name, f.dataType if isinstance(f.dataType, ArrayType) else StringType())
    for f in LANDING_SCHEMA.fields if f.name != LANDING_DAY_COLUMN]


def conform_landing(df: DataFrame) -> DataFrame:
    """Project ``df`` onto the landing schema: cast present columns, NULL-fill absent ones.

    Casting uses ``try_cast`` so a text value in a numeric column becomes NULL instead of
    failing the whole load.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in LANDING_SCHEMA.fields]:
        return df
    present = set(df.columns)
    cols = []
    for field in LANDING_SCHEMA.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landed events that carries its own ``landing_date`` column."""
    return conform_landing(spark.read.parquet(path))


def read_landing_day(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Read one landing day folder ``{root}/date=YYYY-MM-DD`` and tag its rows with the day."""
    df = spark.read.parquet(f"{root}/{LANDING_PARTITION}={run_date}")
    return conform_landing(df.withColumn(LANDING_DAY_COLUMN, F.lit(run_date)))


def read_landing_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Read every landing day under ``root``, whatever types its files give their columns.

    The partition folder becomes ``landing_date`` (text) and is not confused with the event's
    own date: a day folder can hold next-day and late events.
    """
    try:
        return _with_landing_day(_merged(spark, root, [root]))
    except Exception as err:
        if not _types_clash(err):
            raise
    files = [r.path for r in landing_files(spark.read, root).select("path").collect()]
    return read_landing_files(spark, root, files)


def landing_files(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """The Parquet files under ``root`` as rows with their ``path``; nothing in them is read as
    long as the column ``content`` is not selected."""
    return (reader.format("binaryFile").schema(_FILE_SCHEMA)
            .option("pathGlobFilter", "*.parquet").load(root))


def read_landing_files(spark: SparkSession, root: str, files: Sequence[str]) -> DataFrame:
    """Rows of some landing files, conformed to the landing schema.

    Producers infer the types of each file, so one column can be a long in one and a double in
    another, which a single Parquet read refuses. Files that agree are read together.
    """
    groups: list[tuple[dict[str, DataType], list[str]]] = []
    for schema, paths in _agreeing(spark, root, list(files)):
        types = {f.name: f.dataType for f in schema.fields}
        for known, members in groups:
            if all(known.get(name, kind) == kind for name, kind in types.items()):
                known.update(types)
                members += paths
                break
        else:
            groups.append((types, paths))
    parts = []
    for types, paths in groups:
        schema = StructType([StructField(*column) for column in types.items()])
        rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        parts.append(_with_landing_day(rows))
    return reduce(DataFrame.unionByName, parts or [spark.createDataFrame([], LANDING_SCHEMA)])


def _merged(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    return spark.read.option("mergeSchema", "true").option("basePath", root).parquet(*paths)


def _types_clash(err: Exception) -> bool:
    return "merge" in str(err).lower() or "incompatible" in str(err).lower()


def _agreeing(spark: SparkSession, root: str, files: list[str]
              ) -> list[tuple[StructType, list[str]]]:
    """Runs of ``files`` whose schemas merge, found by halving those that do not.

    Spark reads the footers of each part in parallel, and a type usually changes on few days, so
    this takes far fewer steps than there are files.
    """
    if not files:
        return []
    try:
        return [(_merged(spark, root, files).schema, files)]
    except Exception as err:
        if len(files) == 1 or not _types_clash(err):
            raise
    half = len(files) // 2
    return _agreeing(spark, root, files[:half]) + _agreeing(spark, root, files[half:])


def _landing_day() -> Column:
    """The day folder as text, whether or not Spark took it for a date."""
    folder = F.col(LANDING_PARTITION)
    return F.coalesce(F.date_format(folder.try_cast("date"), "yyyy-MM-dd"), folder.cast("string"))


def _with_landing_day(df: DataFrame) -> DataFrame:
    return conform_landing(df.withColumn(LANDING_DAY_COLUMN, _landing_day())
                           .drop(LANDING_PARTITION))


def write_landing_parquet(df: DataFrame, root: str, date_col: str = LANDING_DAY_COLUMN) -> None:
    """Write raw events as Snappy Parquet, one folder per landing day, replacing only the days
    present in ``df`` (dynamic partition overwrite)."""
    with folders_side_by_side(df.sparkSession):
        (
            df.withColumnRenamed(date_col, LANDING_PARTITION)
            .hint("rebalance", LANDING_PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy(LANDING_PARTITION)
            .parquet(root)
        )


def write_landing_json(df: DataFrame, root: str, date_col: str = LANDING_DAY_COLUMN) -> None:
    """Write a JSON Lines copy of raw events per landing day, for debugging and replays. The files
    are gzipped, because field names make up most of each line."""
    with folders_side_by_side(df.sparkSession):
        (
            df.withColumnRenamed(date_col, LANDING_PARTITION)
            .hint("rebalance", LANDING_PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "gzip")
            .partitionBy(LANDING_PARTITION)
            .json(root)
        )


def read_landing_json(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The JSON Lines copy of landed events: its rows, conformed to the landing schema, and the
    lines that cannot be read (``landing_date``, ``file``, ``line``).

    Values are taken as text and then cast like those of Parquet files, so a number written as
    ``12``, ``12.0`` or ``"12"`` is the same. The lines are parsed once, into the work folder,
    because Spark only notices every fault of a line when it reads all columns.
    """
    schema = StructType([*_JSON_FIELDS, StructField("line", StringType()),
                         StructField(LANDING_PARTITION, StringType())])
    parsed = (spark.read.schema(schema).option("columnNameOfCorruptRecord", "line").json(root)
              .select("*", F.col("_metadata.file_path").alias("file")))
    lines = written(parsed, "json-lines")
    malformed = lines.where("line IS NOT NULL").select(
        _landing_day().alias(LANDING_DAY_COLUMN), "file", "line")
    return _with_landing_day(lines.where("line IS NULL").drop("line", "file")), malformed
