"""How likely each customer is to buy in the next 30 days.

Time is cut into slices of 30 days, counted back from the latest sale.  For the
start of each past slice a customer is described by the purchases up to then,
and whether they bought within the slice is known.  A logistic regression learns
from these pairs and scores the customers of today.  A second one, which sees no
line of the last 30 days, scores them as they stood before, so its scores can be
held against what they then did.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_DAYS = 30
# Past slices that a model learns from.
SLICES = 8
RECENT_SLICES = (1, 3, 6, 12)
FEATURES = ["quiet", "known", "quiet_share", "days", *(f"days_{n}" for n in RECENT_SLICES), "lines"]
DAY_SECONDS = 86_400
# Keeps scores free of rounding that depends on how rows are dealt over tasks.
SCORE_DIGITS = 6


def purchase_slices(sales: DataFrame) -> DataFrame:
    """One row per customer and slice: what was known when it began, and whether they bought in it.

    ``slice`` 0 begins with the latest sale, 1 begins 30 days before it, and so on.
    Customers have no row for slices that began before their first purchase.
    """
    latest = sales.agg(F.max("invoice_ts").alias("latest"))
    age = F.floor((F.unix_seconds("latest") - F.unix_seconds("invoice_ts")) / DAY_SECONDS).cast("int").alias("age")
    days = sales.crossJoin(F.broadcast(latest)).groupBy("customer_id", age).agg(F.count(F.lit(1)).alias("lines"))
    # A purchase is known to the slice that begins after it and to later ones, and is the outcome of its own.
    own = F.floor(F.col("age") / SLICE_DAYS).cast("int") + 1
    seen = days.select("*", F.explode(F.sequence(F.lit(0), F.least(own, F.lit(SLICES + 1)))).alias("slice"))
    before = F.col("age") - SLICE_DAYS * F.col("slice")
    known = before >= 0
    rows = seen.groupBy("customer_id", "slice").agg(
        F.min(F.when(known, before)).alias("quiet_days"),
        F.max(F.when(known, before)).alias("known_days"),
        F.count(F.when(known, 1)).alias("day_count"),
        F.sum(F.when(known, F.col("lines"))).alias("line_count"),
        *(F.count(F.when(known & (before < SLICE_DAYS * n), 1)).alias(f"count_{n}") for n in RECENT_SLICES),
        F.max((~known & (before >= -SLICE_DAYS)).cast("double")).alias("bought"),
    ).where("day_count > 0")
    return rows.select(
        "customer_id", "slice", "bought",
        F.log1p("quiet_days").alias("quiet"), F.log1p("known_days").alias("known"),
        ((F.col("quiet_days") + 1) * F.col("day_count") / (F.col("known_days") + SLICE_DAYS)).alias("quiet_share"),
        F.log1p("day_count").alias("days"), F.log1p("line_count").alias("lines"),
        *(F.log1p(f"count_{n}").alias(f"days_{n}") for n in RECENT_SLICES))


def scores_at(slices: DataFrame, at: int) -> DataFrame:
    """``customer_id`` and ``score`` of buying in slice ``at``, learned from earlier slices only.

    Without an earlier slice, or with one outcome only, everyone gets the share
    of buyers seen so far, counting one buyer and one other more.
    """
    past = slices.where(F.col("slice") > at)
    buyers, rows = past.agg(F.coalesce(F.sum("bought"), F.lit(0.0)), F.count(F.lit(1))).first()
    now = slices.where(F.col("slice") == at)
    if not 0 < buyers < rows:
        return now.select("customer_id", F.lit((buyers + 1) / (rows + 2)).alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=0.001).fit(vectors.transform(past))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        odds += float(weight) * F.col(name)
    return now.select("customer_id", F.round(1 / (1 + F.exp(-odds)), SCORE_DIGITS).alias("score"))


def next_purchase(slices: DataFrame) -> DataFrame:
    """Per customer the scores for the past and the next 30 days, and whether they bought in the past ones.

    ``holdout_score`` is null for customers who first bought in the past 30 days.
    """
    customers = slices.where("slice = 0").select("customer_id")
    bought = slices.where("slice = 1").select("customer_id", (F.col("bought") > 0).alias("bought_again"))
    held = scores_at(slices, 1).withColumnRenamed("score", "holdout_score")
    coming = scores_at(slices, 0).withColumnRenamed("score", "next_score")
    joined = customers.join(bought, "customer_id", "left").join(held, "customer_id", "left").join(coming, "customer_id")
    return joined.select("customer_id", F.coalesce("bought_again", F.lit(True)).alias("bought"), "holdout_score", "next_score")


def ranking_quality(scored: DataFrame) -> float | None:
    """Share of pairs of a buyer and another customer in which the buyer scored higher; none without both."""
    judged = scored.where("holdout_score is not null").select("holdout_score", F.col("bought").cast("double").alias("bought"))
    if judged.select("bought").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="holdout_score", labelCol="bought", numBins=0).evaluate(judged)
