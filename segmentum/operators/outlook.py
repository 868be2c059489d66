"""What buyers will do next: who stops buying, and what the others will spend.

Models learn from an earlier window whose outcome is known by now and are applied to the
present. With a cut and a span of days, buyers' histories up to ``cut - days`` are the
examples, their purchases from then up to the cut the outcomes. Nothing dated on or after
the cut reaches a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUT, DAYS = dt.date(2024, 10, 3), 90

# Habits that the models see, made of the columns of ``buyer_histories``.
HABITS = {
    "recency": "ln(1 + recency)",
    "age": "ln(1 + age)",
    "purchases": "ln(1 + purchases)",
    "recent": "ln(1 + recent)",
    "half_recent": "ln(1 + half_recent)",
    "quiet_spans": "recency / span",
    "quiet_share": "recency / (1 + age)",
}
# A buyer's mean purchase counts as so many purchases of the overall mean, plus its own.
PRIOR_PURCHASES = 5
# Digits of a probability that don't depend on the order in which a cluster adds numbers.
DIGITS = 6


def daily_purchases(latest: DataFrame) -> DataFrame:
    """Purchases and spend per buyer and day, from one row per purchase; stored for repeated passes."""
    return (latest.where(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
            .groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend"))
            .checkpoint())


def buyer_histories(daily: DataFrame, cut: dt.date, days: int) -> DataFrame:
    """Habits of every buyer up to the day before ``cut``, and what it did in the ``days`` days from then on.

    ``recent`` and ``half_recent`` count purchases in the last and the last two spans of
    ``days``. ``next_purchases`` and ``next_spend`` are the outcome.
    """
    ago = F.datediff(F.lit(cut), "txn_date")  # 1 for the day before the cut, 0 and less from the cut on
    past = ago > 0

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    rows = daily.where(ago > -days).groupBy("customer_id").agg(
        F.min(F.when(past, ago)).alias("recency"), F.max(F.when(past, ago)).alias("age"),
        total("n", past).alias("purchases"), total("spend", past).alias("spent"),
        total("n", past & (ago <= days)).alias("recent"), total("n", past & (ago <= 2 * days)).alias("half_recent"),
        total("n", ~past).alias("next_purchases"), total("spend", ~past).cast("decimal(20,2)").alias("next_spend"))
    rows = rows.where("recency is not null").withColumn("span", F.lit(days))
    habits = VectorAssembler(inputCols=[f"habit_{name}" for name in HABITS], outputCol="habits")
    return habits.transform(rows.select("*", *(F.expr(made).alias(f"habit_{name}") for name, made in HABITS.items())))


def churn_scores(latest: DataFrame, cut: dt.date = CUT, days: int = DAYS) -> DataFrame:
    """The probability that a buyer buys nothing in the ``days`` days from ``cut`` on, and whether that came true.

    ``latest`` has one row per purchase. A logistic regression on the earlier window gives
    the probabilities; where that window shows only one outcome, or no buyers, they are its
    share of churned buyers, or a half.
    """
    daily = daily_purchases(latest)
    churned = F.col("next_purchases") == 0
    examples = buyer_histories(daily, cut - dt.timedelta(days), days).select(
        "habits", churned.cast("double").alias("label")).checkpoint()
    buyers = buyer_histories(daily, cut, days).withColumn("churned", churned)
    share = examples.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        probability = F.lit(0.5 if share is None else share)
    else:
        model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=1e-4).fit(examples)
        buyers, probability = model.transform(buyers), vector_to_array("probability")[1]
    return buyers.select("customer_id", F.round(probability, DIGITS).alias("churn_probability"), "churned")


def future_value_scores(latest: DataFrame, cut: dt.date = CUT, days: int = DAYS) -> DataFrame:
    """What every buyer is expected to spend in the ``days`` days from ``cut`` on, and what it did spend.

    A Poisson regression on the earlier window gives the expected number of purchases. Each
    is worth the buyer's mean purchase, drawn towards that of all buyers while it has few.
    Without purchases in the earlier window nothing is expected.
    """
    daily = daily_purchases(latest)
    examples = buyer_histories(daily, cut - dt.timedelta(days), days).select(
        "habits", F.col("next_purchases").cast("double").alias("label")).checkpoint()
    buyers = buyer_histories(daily, cut, days)
    if examples.where("label > 0").isEmpty():
        buyers = buyers.withColumn("expected", F.lit(0.0))
    else:
        buyers = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="habits", labelCol="label",
                                             predictionCol="expected", regParam=1e-4).fit(examples).transform(buyers)
    mean = daily.where(F.col("txn_date") < F.lit(cut)).agg(F.sum("spend") / F.sum("n")).first()[0] or 0
    worth = ((F.col("spent").cast("double") + PRIOR_PURCHASES * float(mean)) / (F.col("purchases") + PRIOR_PURCHASES))
    return buyers.select("customer_id", F.round(F.col("expected") * F.greatest(worth, F.lit(0.0)), 2)
                         .alias("expected_spend"), F.col("next_spend").alias("actual_spend"))
