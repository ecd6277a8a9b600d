"""Table maintenance as plain Spark jobs: write alignment, compaction, Z-order clustering and
per-partition file statistics.

All rewrites write to a new path and never touch their input, so a failed run leaves the
source intact and can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.schema import EVENT_PARTITION_COLUMNS
from questlog.sources.workspace import folders_side_by_side

ZORDER_COLUMNS = ("user_id", "event_timestamp")
ZORDER_BITS = 8


def align_partitions(df: DataFrame, cols: Sequence[str] = EVENT_PARTITION_COLUMNS,
                     spread: int = 1, spread_key: str = "event_id") -> DataFrame:
    """Shuffle on the table's partition columns so each folder is written by few tasks (few
    files). ``spread`` > 1 splits each folder over that many tasks by a hash of
    ``spread_key``, for folders too large for one task."""
    keys = [F.col(c) for c in cols]
    if spread > 1:
        keys.append(F.pmod(F.xxhash64(spread_key), F.lit(spread)))
    return df.repartition(*keys)


def compact_table(spark: SparkSession, src: str, dst: str,
                  partition_cols: Sequence[str] = EVENT_PARTITION_COLUMNS,
                  max_records_per_file: int = 1_000_000) -> None:
    """Rewrite a partitioned Parquet table with many small files into few files per folder.

    The rebalance hint lets adaptive execution size the write tasks from the data, splitting
    a hot folder and merging small ones, and ``maxRecordsPerFile`` caps file size. Every row is
    kept.
    """
    df = spark.read.parquet(src)
    with folders_side_by_side(spark):
        (
            df.hint("rebalance", *partition_cols).write.mode("errorifexists")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*partition_cols).parquet(dst)
        )


def _numeric_key(df: DataFrame, col: str) -> Column:
    """An order-preserving number for times, dates and numbers."""
    typ, c = df.schema[col].dataType.simpleString(), F.col(col)
    if typ.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return (F.unix_date(c) if typ == "date" else c).cast("double")


def _bucket_numbers(df: DataFrame, col: str, out: str, buckets: int,
                    relative_error: float) -> DataFrame:
    """Add ``out``: the quantile bucket of a numeric column, 0 for NULL."""
    key = F.coalesce(_numeric_key(df, col), F.lit(-1.0))
    keyed = df.withColumn("_key", key)
    cuts = keyed.approxQuantile("_key", [i / buckets for i in range(1, buckets)], relative_error)
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    return Bucketizer(splits=splits, inputCol="_key", outputCol=out,
                      handleInvalid="keep").transform(keyed).drop("_key")


def _bucket_text(df: DataFrame, col: str, out: str, buckets: int) -> DataFrame:
    """Add ``out``: the range of the sorted distinct values that a text falls into.

    Whole values are compared, so ids that share a long prefix still separate.
    """
    ranges = (df.select(F.col(col).alias("_value")).where(F.col(col).isNotNull()).distinct()
              .repartitionByRange(buckets, "_value")
              .select("_value", F.spark_partition_id().cast("double").alias(out)))
    return (df.join(ranges, F.col(col) == F.col("_value"), "left").drop("_value")
            .fillna(0.0, [out]))


def z_value(df: DataFrame, cols: Sequence[str] = ZORDER_COLUMNS, bits: int = ZORDER_BITS,
            relative_error: float = 0.001) -> DataFrame:
    """Add ``_z``: the bit-interleaved buckets of ``cols``, ``2^bits`` for each.

    Buckets are ranges of the sorted values; hashing would scatter neighbours and defeat
    min/max skipping.
    """
    keyed = df
    for i, c in enumerate(cols):
        if df.schema[c].dataType.simpleString() == "string":
            keyed = _bucket_text(keyed, c, f"_b{i}", 2 ** bits)
        else:
            keyed = _bucket_numbers(keyed, c, f"_b{i}", 2 ** bits, relative_error)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i in range(len(cols)):
            b = F.col(f"_b{i}").cast("long")
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)),
                                        bit * len(cols) + i))
    return keyed.withColumn("_z", z).drop(*[f"_b{i}" for i in range(len(cols))])


def zorder_table(spark: SparkSession, src: str, dst: str,
                 by: Sequence[str] = ZORDER_COLUMNS,
                 partition_cols: Sequence[str] = EVENT_PARTITION_COLUMNS,
                 num_partitions: int | None = None) -> None:
    """Rewrite a partitioned table so that, inside each folder, files hold narrow ranges of
    every ``by`` column (Z-order), letting filters on either column skip files by their
    min/max statistics. Timestamps are written as microseconds so they carry statistics."""
    df = z_value(spark.read.parquet(src), by)
    keys = [F.col(c) for c in partition_cols] + [F.col("_z")]
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    out = ranged.sortWithinPartitions(*partition_cols, "_z").drop("_z")
    conf = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(conf)
    spark.conf.set(conf, "TIMESTAMP_MICROS")
    try:
        out.write.mode("errorifexists").partitionBy(*partition_cols).parquet(dst)
    finally:
        spark.conf.set(conf, previous)


def table_detail(spark: SparkSession, path: str,
                 partition_cols: Sequence[str] = EVENT_PARTITION_COLUMNS) -> DataFrame:
    """Per partition folder: data files, their total bytes and rows. Each file is counted once
    (rows are first counted per file, from the scan's file metadata)."""
    df = spark.read.parquet(path)
    per_file = df.select(*partition_cols, "_metadata.file_path", "_metadata.file_size").groupBy(
        *partition_cols, "file_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_size"))
    return per_file.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("_size").cast("bigint").alias("size_bytes"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )


def file_ranges(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Per data file: partition values, rows, and the min and max of each of ``cols`` (how
    narrowly files cluster; narrow ranges let min/max statistics skip files)."""
    df = spark.read.parquet(path)
    parts = [c for c in EVENT_PARTITION_COLUMNS if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).cast("string").alias(f"min_{c}"), F.max(c).cast("string").alias(f"max_{c}")]
    return df.groupBy(*parts, F.col("_metadata.file_name").alias("file_name")).agg(*aggs)


def table_summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per named table path: data files, bytes and rows (each file counted once)."""
    out = None
    for name, path in tables.items():
        per_file = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size")
        one = per_file.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_size")).agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("_size").cast("bigint").alias("size_bytes"),
            F.sum("_rows").cast("bigint").alias("row_count"),
        ).select(F.lit(name).alias("table_version"), "file_count", "size_bytes", "row_count")
        out = one if out is None else out.unionByName(one)
    return out
