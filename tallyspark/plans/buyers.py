"""Segments and movements of shop buyers, known players or not."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.expressions import round_half_up
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.quantiles import quantile_columns
from tallyspark.operators.ranking import ensure_checkpoint_dir
from tallyspark.plans.game_shop import positive_purchases
from tallyspark.plans.sqlcheck import TRANSACTIONS_CTE, half_up
from tallyspark.sources.tables import read_table

SCORES = 5


def player_rfm_scores(purchases: DataFrame, scores: int = SCORES) -> DataFrame:
    """Recency, frequency and spend of every buying player, scored from 1 to ``scores`` (best).

    A score depends on the share of players who are strictly worse, so equal
    players share it. Such scores change at the discrete quantiles of a measure,
    of which there are few: players are compared with these and never ranked one by one.
    """
    ensure_checkpoint_dir(purchases)
    players = (
        positive_purchases(purchases)
        .where(F.col("purchase_date").isNotNull())
        .groupBy(F.col("id").alias("player_id"))
        .agg(F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), round_half_up(F.sum("amount"), 2).alias("spend"))
        .checkpoint(eager=True)
    )
    measures = {"recency": F.unix_date("last_purchase"), "frequency": F.col("purchases"), "monetary": F.col("spend")}
    scored = players
    for name, measure in measures.items():
        bounds = quantile_columns(players.select(measure.alias("v")), "v", {f"_{k}": k / scores for k in range(1, scores)}, method="discrete")
        passed = [F.when(measure > F.col(f"_{k}"), 1).otherwise(0) for k in range(1, scores)]
        # one row of bounds
        scored = join_null_safe(scored, F.broadcast(bounds), []).select(*scored.columns, sum(passed, F.lit(1)).alias(name))
    return scored.withColumn("segment", F.concat(*measures))


def monthly_buyer_lifecycle(purchases: DataFrame) -> DataFrame:
    """Per calendar month: buyers who are new, stayed or came back, those lost since the month before, and revenue by group.

    A player comes down to one row per month with purchases before the months are
    compared, so an active player costs no more than others. Months without buyers have a row.
    """
    ensure_checkpoint_dir(purchases)
    month = F.trunc("purchase_date", "month")
    active = positive_purchases(purchases).where(F.col("purchase_date").isNotNull()).groupBy("id", month.alias("month")).agg(F.sum("amount").alias("revenue"))
    own = Window.partitionBy("id").orderBy("month")
    following = F.add_months("month", 1)
    moves = active.select(
        "month",
        "revenue",
        F.when(F.lag("month").over(own).isNull(), "new").when(F.lag(following).over(own) == F.col("month"), "retained").otherwise("returning").alias("kind"),
        F.when(F.coalesce(F.lead("month").over(own) != following, F.lit(True)), following).alias("lost_in"),
    )
    cells = moves.groupBy("month", "kind", "lost_in").agg(F.count(F.lit(1)).alias("players"), F.sum("revenue").alias("revenue")).checkpoint(eager=True)
    of = lambda kind, what: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(what))), F.lit(0))
    groups = {"new_buyers": "new", "retained": "retained", "returning": "returning"}
    per_month = cells.groupBy("month").agg(
        F.sum("players").alias("buyers"),
        *[of(kind, "players").alias(name) for name, kind in groups.items()],
        *[of(kind, "revenue").alias(f"revenue_{kind}") for kind in groups.values()],
    )
    lost = cells.where(F.col("lost_in").isNotNull()).groupBy(F.col("lost_in").alias("month")).agg(F.sum("players").alias("lost"))
    span = cells.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return calendar.join(per_month, "month", "left").join(lost, "month", "left").fillna(0).select(
        "month", "buyers", *groups, "lost", *[f"revenue_{kind}" for kind in groups.values()]
    )


def repeat_purchase_forecast(purchases: DataFrame) -> DataFrame:
    """For every buyer before the latest month: purchases so far, whether they bought in it, and the predicted probability.

    The model is a logistic regression on purchases per month. It learns from
    the month before the latest one, given all months before that, so nothing of the latest month
    enters a score. If the purchases before it span a single month, scores are NULL.
    """
    ensure_checkpoint_dir(purchases)
    dated = positive_purchases(purchases).where(F.col("purchase_date").isNotNull())
    months = dated.groupBy("id", F.trunc("purchase_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    span = months.agg(F.min("month").alias("first_month"), F.max("month").alias("target"), F.max(F.add_months("month", -1)).alias("learned")).first()

    def buyers_before(month: dt.date) -> DataFrame:
        length = (month.year - span.first_month.year) * 12 + month.month - span.first_month.month
        before = F.col("month") < F.lit(month)
        known = months.groupBy("id").agg(F.sum(F.when(before, F.col("n"))).alias("purchases"), F.max(F.col("month") == F.lit(month)).alias("bought"))
        return known.where(F.col("purchases").isNotNull()).withColumn("rate", F.log1p(F.col("purchases") / max(length, 1)))

    if span.target is None:
        return months.select(F.col("id").alias("player_id"), F.col("n").alias("purchases"), F.lit(True).alias("bought"), F.lit(0.0).alias("score")).limit(0)
    scored = buyers_before(span.target)
    examples = buyers_before(span.learned)
    latest = months.where(F.col("month") < F.lit(span.target)).agg(F.max("month")).first()[0]
    score = F.lit(None).cast("double")
    if latest is not None and latest > span.first_month:
        features = VectorAssembler(inputCols=["rate"], outputCol="features")
        model = LogisticRegression(labelCol="label").fit(features.transform(examples.withColumn("label", F.col("bought").cast("double"))))
        scored, score = model.transform(features.transform(scored)), vector_to_array("probability")[1]
    return scored.select(F.col("id").alias("player_id"), "purchases", "bought", score.alias("score"))


# ---------------------------------------------------------------- jobs


def player_rfm_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return player_rfm_scores(read_table(spark, base, "purchases"))


def monthly_buyer_lifecycle_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_buyer_lifecycle(read_table(spark, base, "purchases"))


def repeat_purchase_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_purchase_forecast(read_table(spark, base, "purchases"))


# ---------------------------------------------------------------- reference SQL

_PAID = f"{TRANSACTIONS_CTE}, paid AS (SELECT id, TRY_CAST(date AS DATE) AS day, amount FROM tx WHERE amount > 0 AND TRY_CAST(date AS DATE) IS NOT NULL)"

PLAYER_RFM_SCORES_SQL = f"""
WITH {_PAID}, player AS (
  SELECT id AS player_id, max(day) AS last_purchase, count(*) AS purchases, {half_up('sum(amount)', 2)} AS spend FROM paid GROUP BY id
), scored AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_purchase) - 1 AS r, rank() OVER (ORDER BY purchases) - 1 AS f, rank() OVER (ORDER BY spend) - 1 AS m FROM player
)
SELECT player_id, last_purchase, purchases, spend, 1 + 5 * r // n AS recency, 1 + 5 * f // n AS frequency, 1 + 5 * m // n AS monetary,
  concat(1 + 5 * r // n, 1 + 5 * f // n, 1 + 5 * m // n) AS segment
FROM scored
"""

MONTHLY_BUYER_LIFECYCLE_SQL = f"""
WITH {_PAID}, active AS (
  SELECT id, date_trunc('month', day) AS month, sum(amount) AS revenue FROM paid GROUP BY ALL
), calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active
), kind AS (
  SELECT a.*, CASE WHEN month = min(month) OVER (PARTITION BY id) THEN 'new'
    WHEN EXISTS (SELECT 1 FROM active b WHERE b.id IS NOT DISTINCT FROM a.id AND b.month = a.month - INTERVAL 1 MONTH) THEN 'retained' ELSE 'returning' END AS kind
  FROM active a
), lost AS (
  SELECT a.month + INTERVAL 1 MONTH AS month, count(*) AS lost FROM active a
  WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.id IS NOT DISTINCT FROM a.id AND b.month = a.month + INTERVAL 1 MONTH) GROUP BY 1
)
SELECT CAST(month AS DATE) AS month, count(kind) AS buyers, count(*) FILTER (kind = 'new') AS new_buyers, count(*) FILTER (kind = 'retained') AS retained,
  count(*) FILTER (kind = 'returning') AS returning, coalesce(any_value(lost), 0) AS lost, coalesce(sum(revenue) FILTER (kind = 'new'), 0) AS revenue_new,
  coalesce(sum(revenue) FILTER (kind = 'retained'), 0) AS revenue_retained, coalesce(sum(revenue) FILTER (kind = 'returning'), 0) AS revenue_returning
FROM calendar LEFT JOIN kind USING (month) LEFT JOIN lost USING (month) GROUP BY month
"""
