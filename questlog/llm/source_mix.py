"""Mixing sources to target weights, as plain DataFrame operations.

Every document gets a hash-random key, and each source is cut where its running word count, in
key order, reaches its target; a target above the source's size repeats the source in whole
epochs first. The running count is a two-level prefix sum: keys are filed in equal ranges, range
totals are summed along a source, and documents only within their range. A source that holds
most of the rows is therefore spread over as many tasks as it needs.

Targets share the size of all sources by weight. A target stops at ``max_repeats`` times its
source's size, and the excess goes to the others by weight until none is above its limit.

Defined cases: a null or blank text has size 0 and is never taken; a null source is a source of
its own; repeated rows count each time; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Documents per key range, about.
RANGE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``docs`` and ``target`` words of each source.

    Sources take ``weights`` in turn, ordered by code point with null last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("docs"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sources.withColumn("weight", F.get(turn, (order % len(weights)).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_repeats)))
    # Sources reach their limits in the order of limit per weight. What is left after the
    # limits of the first ones goes to the rest by weight; the first level that the next
    # source's limit can hold is the final one.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    holds = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (sources.withColumn("level", level)
            .withColumn("level", F.coalesce(F.first(holds, ignorenulls=True).over(
                rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
                F.lit(float("inf"))))
            .select("source", "source_size", "docs",
                    F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
        max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per document its ``size`` in words and how many words the mix takes, repeats counted.

    The document at a source's cut is taken in part, so every source meets its target to the
    word. The same input always gives the same mix.
    """
    sizes = stored(_sized(docs), "sizes")
    return _taken(sizes, sizes, weights, max_repeats).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def _sized(docs: DataFrame, *carried: Column) -> DataFrame:
    return docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "source").alias("key"), *carried)


def _taken(rows: DataFrame, sizes: DataFrame, weights: tuple[float, ...],
           max_repeats: float) -> DataFrame:
    """``rows`` with the words the mix takes of each; ``sizes`` has the same rows, stored."""
    targets = source_targets(sizes, weights, max_repeats)
    ranges = F.greatest(F.ceil(F.col("docs") / RANGE_ROWS), F.lit(1))
    # The key's upper 32 bits, scaled to the number of ranges: ascending with the key.
    place = F.floor((F.shiftright("key", 32) + F.lit(1 << 31)) * ranges / F.lit(1 << 32))

    def filed(part: DataFrame) -> DataFrame:
        return (part.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
                .select("d.*", "t.source_size", "t.target", place.alias("range")))

    totals = filed(sizes).groupBy("source", "range").agg(F.sum("size").alias("total"))
    along = Window.partitionBy("source").orderBy("range")
    totals = totals.select(F.col("source").alias("in_source"), F.col("range").alias("in_range"),
                           (F.sum("total").over(along) - F.col("total")).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (filed(rows).withColumn("upto", F.sum("size").over(within))
              .join(totals, F.expr("source <=> in_source AND range = in_range"))
              .withColumn("begin", F.expr("before + upto - size")))
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - epochs * F.col("source_size")
    cut = F.greatest(F.least(rest - F.col("begin"), F.col("size")), F.lit(0))
    return placed.withColumn("taken", (epochs * F.col("size") + cut).cast("long"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mix itself: ``docs`` rows repeated, left out or cut as `mix` says.

    Every row has its own part of the mix, also where rows share a ``doc_id``. A cut text ends
    after the last word taken from it.
    """
    taken = _taken(_sized(docs, F.struct("*").alias("row")), stored(_sized(docs), "sizes"),
                   weights, max_repeats)
    copies = (taken.where("taken > 0").select("row", "size", F.explode(F.expr(
        "transform(sequence(0L, (taken - 1) DIV size), i -> taken - i * size)")).alias("left")))
    first_words = F.expr(r"regexp_extract(row.text, concat('^(?:[\\x20\\x09-\\x0D]*+"
                         r"[^\\x20\\x09-\\x0D]++){', left, '}+'), 0)")
    return copies.select(*[F.when(F.col("left") < F.col("size"), first_words)
                           .otherwise(F.col("row.text")).alias("text") if c == "text"
                           else F.col("row").getField(c).alias(c)
                           for c in docs.columns])
