"""Churn risk: how likely each player is to stay away for the next two weeks.

The model learns from the past: players are described as they stood on several earlier days, and
whether they played in the two weeks after each of those days is known by the scoring date. Nothing
that happened later takes part. The trained model is stored, so that other days can be scored with
it without training anew.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.operators import models

#: Days without a session that make a player churned.
AWAY_DAYS = 14
#: Past days on which players are described for training, in days before the scoring date.
LOOK_BACKS = (14, 21, 28, 35, 42, 49)
_SEGMENTS = ("casual", "mid-core", "whale", "churned")
_FEATURES = {
    "log_recency": "ln(1 + recency)",
    "log_tenure": "ln(1 + tenure)",
    "log_days": "ln(1 + days)",
    "days_7": "days_7",
    "days_14": "days_14",
    "days_28": "days_28",
    "log_sessions_28": "ln(1 + sessions_28)",
    # Share of days played since the first, and how unusual the present pause is.
    "pace": "days / (tenure + 1)",
    "pause": "ln(1 + recency * days / (tenure + 1))",
    "payer": "CAST(payer AS double)",
    **{f"segment_{i}": f"segment_{i} / sessions" for i in range(len(_SEGMENTS))},
}


def dated_sessions(ev: DataFrame, scoring_date: str) -> DataFrame:
    """Sessions by user and start day. ``known`` ones come from events up to ``scoring_date``
    alone; the others are those that start later."""
    upto = F.col("event_date") <= F.lit(scoring_date).cast("date")

    def of(events: DataFrame) -> DataFrame:
        return models.session_metrics(events).select("user_id", "event_date", "segment_id",
                                                     "had_purchase")

    return (of(ev.where(upto)).withColumn("known", F.lit(True))
            .unionByName(of(ev).where(~upto).withColumn("known", F.lit(False))))


def player_features(sessions: DataFrame, days: list[str]) -> DataFrame:
    """Players as they stood on each of ``days``, from their sessions up to that day."""
    daily = sessions.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("had_purchase").alias("payer"),
        *[F.count(F.when(F.col("segment_id") == s, 1)).alias(f"segment_{i}")
          for i, s in enumerate(_SEGMENTS)])
    on = F.explode(F.array(*[F.lit(d).cast("date") for d in days]))
    age = F.datediff("on", "event_date")
    players = (daily.withColumn("on", on).where("event_date <= on").groupBy("user_id", "on").agg(
        F.min(age).alias("recency"), F.max(age).alias("tenure"), F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("sessions"), F.bool_or("payer").alias("payer"),
        F.sum(F.when(age < 28, F.col("n")).otherwise(0)).alias("sessions_28"),
        *[F.count(F.when(age < n, 1)).alias(f"days_{n}") for n in (7, 14, 28)],
        *[F.sum(f"segment_{i}").alias(f"segment_{i}") for i in range(len(_SEGMENTS))]))
    return players.select("user_id", "on", *[
        F.expr(f"CAST({sql} AS double)").alias(f"f_{name}") for name, sql in _FEATURES.items()])


def with_outcome(players: DataFrame, sessions: DataFrame, day: str | None = None) -> DataFrame:
    """``players`` with ``churned``: no session starts in the ``AWAY_DAYS`` after their day ``on``,
    or after ``day`` if that is given."""
    dated = players if day is None else players.withColumn("on", F.lit(day).cast("date"))
    played = sessions.select("user_id", "event_date").distinct()
    back = (dated.select("user_id", "on").join(played, "user_id")
            .where(f"event_date > on AND event_date <= date_add(on, {AWAY_DAYS})")
            .select("user_id", "on").distinct().withColumn("back", F.lit(True)))
    found = dated.join(back, ["user_id", "on"], "left").withColumn(
        "churned", F.col("back").isNull())
    return found.select(*players.columns, "churned")


def train(sessions: DataFrame, scoring_date: str, path: str) -> None:
    """Fit the model to ``sessions``, none later than ``scoring_date``, and store it at ``path``.

    Where there is no past to learn from, one made-up player of each outcome makes every
    probability one half.
    """
    end = date.fromisoformat(scoring_date)
    days = [str(end - timedelta(days=n)) for n in LOOK_BACKS]
    past = with_outcome(player_features(sessions, days), sessions).drop("user_id", "on").persist()
    if past.isEmpty():
        names = ", ".join(f"0D AS {c}" for c in past.columns if c != "churned")
        past = sessions.sparkSession.sql(f"SELECT {names}, explode(array(true, false)) AS churned")
    inputs = [c for c in past.columns if c != "churned"]
    steps = [VectorAssembler(inputCols=inputs, outputCol="features"),
             LogisticRegression(labelCol="label", regParam=0.001, maxIter=100)]
    model = Pipeline(stages=steps).fit(past.withColumn("label", F.col("churned").cast("double")))
    past.unpersist()
    model.save(path)


def score(sessions: DataFrame, scoring_date: str, path: str) -> DataFrame:
    """``churn_probability`` of every player in ``sessions``, by the model stored at ``path``."""
    scored = PipelineModel.load(path).transform(player_features(sessions, [scoring_date]))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
