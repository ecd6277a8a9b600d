"""Growth reports on small built tables: the p-value function and the churn model."""

import math
import random

from pyspark.sql import functions as F

from questlog.operators import churn
from questlog.operators.growth import two_sided_p_value


def test_p_values_equal_the_error_function(spark):
    values = [0.0, 1e-9, 0.5, 1.96, -1.96, 2.8, 2.83, 4.0, -7.5, 20.0]
    found = spark.createDataFrame([(z,) for z in values], "z double").select(
        "z", two_sided_p_value(F.col("z")).alias("p")).collect()
    for z, p in found:
        assert math.isclose(p, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-11), z


def _sessions(spark, players: int, seed: int):
    """Made-up players: some play every few days, the others stopped at some day."""
    pick = random.Random(seed)
    rows = []
    for user in range(players):
        stop = 200 if user % 2 else pick.randint(10, 80)
        day = pick.randint(0, 5)
        while day < min(stop, 120):
            rows.append((f"u{user}", day))
            day += pick.randint(1, 5)
    return spark.createDataFrame(rows, "user_id string, day int").selectExpr(
        "user_id", "date_add(DATE'2026-01-01', day) AS event_date", "'casual' AS segment_id",
        "false AS had_purchase")


def test_players_who_stopped_score_higher(spark, tmp_path):
    sessions = _sessions(spark, 120, 1)
    known = sessions.where("event_date <= '2026-04-01'")
    churn.train(known, "2026-04-01", str(tmp_path / "model"))
    scores = churn.score(known, "2026-04-01", str(tmp_path / "model"))
    rows = churn.with_outcome(scores, sessions, "2026-04-01").collect()
    assert len(rows) == 120
    assert sum((r.churn_probability > 0.5) == r.churned for r in rows) >= 114


def test_without_a_past_every_player_scores_one_half(spark, tmp_path):
    first = spark.sql("SELECT 'u' AS user_id, DATE'2026-04-01' AS event_date,"
                      " 'casual' AS segment_id, false AS had_purchase")
    churn.train(first, "2026-04-01", str(tmp_path / "model"))
    scores = churn.score(first, "2026-04-01", str(tmp_path / "model"))
    assert [round(r.churn_probability, 6) for r in scores.collect()] == [0.5]
    assert churn.score(first.limit(0), "2026-04-01", str(tmp_path / "model")).count() == 0
