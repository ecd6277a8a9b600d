"""Split numbering equals one-window numbering, including for one very busy key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from questlog.operators.ordering import number_within


def test_split_numbering_matches_single_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 else f"u{rng.randrange(40)}"  # one key holds two thirds of rows
        day = rng.randrange(20)
        rows.append((f"e{i:05d}", user, day, rng.randrange(5), float(rng.randrange(100)) / 4))
    df = spark.createDataFrame(rows, "event_id string, user_id string, day int, t int, amount double")
    df = df.withColumn("amount", F.col("amount").cast("decimal(38,4)"))
    order = [F.col("day"), F.col("t"), F.col("event_id")]
    split = number_within(df, "user_id", "day", order, "n", running_sum_of=F.col("amount"),
                          running_col="run")
    w = Window.partitionBy("user_id").orderBy(*order)
    plain = df.withColumns({
        "n": F.row_number().over(w),
        "run": F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    got = {(r.event_id, r.n, float(r.run)) for r in split.collect()}
    expected = {(r.event_id, r.n, float(r.run)) for r in plain.collect()}
    assert got == expected
