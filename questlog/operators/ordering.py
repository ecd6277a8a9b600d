"""Per-key numbering and running sums that stay balanced when one key is huge.

A plain ``row_number().over(Window.partitionBy(user))`` sorts every row of a user in one task,
so an automated account holding a large share of all events becomes one straggler task. Here
the order is split by a coarse bucket that is monotone in the sort order (``time_slice`` for a
time order): rows are numbered inside each (key, bucket), and each bucket is offset by the rows
of the key's earlier buckets. The per-bucket summary has one row per (key, bucket), so its
window holds at most the number of active slices of a key, about 35,000 a year. The result equals
the one-window numbering exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SLICE_SECONDS = 900


def time_slice(time: str) -> Column:
    """The quarter of an hour that ``time`` falls in, as a number: even a key's busiest day is
    spread over up to 96 of them."""
    return F.floor(F.unix_seconds(time) / SLICE_SECONDS)


def number_within(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[Column],
    number_col: str,
    running_sum_of: Column | None = None,
    running_col: str | None = None,
) -> DataFrame:
    """Add ``number_col`` = 1-based position of each row within ``key`` by ``order``.

    ``order`` must sort by ``bucket`` first (or by something ``bucket`` is monotone in, such as
    a timestamp and its date). With ``running_sum_of``, also add ``running_col`` = the sum of
    that (exact, decimal) value over the key's rows up to and including this one.
    """
    inner = Window.partitionBy(key, bucket).orderBy(*order)
    cols = {"_pos": F.row_number().over(inner)}
    if running_sum_of is not None:
        cols["_run"] = F.sum(F.coalesce(running_sum_of, F.lit(0))).over(
            inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = df.withColumns(cols)

    agg = [F.count(F.lit(1)).alias("_n")]
    if running_sum_of is not None:
        agg.append(F.sum(F.coalesce(running_sum_of, F.lit(0))).alias("_s"))
    per_bucket = df.groupBy(key, bucket).agg(*agg)
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = {"_n_before": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    if running_sum_of is not None:
        offsets["_s_before"] = F.coalesce(F.sum("_s").over(before), F.lit(0))
    per_bucket = per_bucket.withColumns(offsets).drop("_n", "_s")

    out = numbered.join(per_bucket, [key, bucket], "inner")
    out = out.withColumn(number_col, (F.col("_pos") + F.col("_n_before")).cast("int"))
    if running_sum_of is not None:
        out = out.withColumn(running_col, F.col("_run") + F.col("_s_before"))
    return out.drop("_pos", "_n_before", "_run", "_s_before")
