"""How long orders take to ship: a promise for new ones, and the share that still waits after some hours."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.periods import utc_day
from tendero.session import work_dir
from tendero.sources.tables import Extracts

LEARN_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FEATURES = ["hour_of_week", "hour", "weekday", "month", "day_of_month", "total"]


# --- promised shipping time -----------------------------------------------------

def shipping_examples(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """(order_id, placed_at, shipped_at, hours) and the features of every order.

    The features are the order's total and its place in the calendar: all that is known of it at checkout.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("placed_at"), F.min("total_amount").alias("total"))
    shipped = changes.where("status = 'SHIPPED'").groupBy("order_id").agg(F.min("changed_at").alias("shipped_at"))
    day, hour = utc_day("placed_at"), F.pmod(F.floor(F.unix_micros("placed_at") / 3_600_000_000), F.lit(24))
    return (
        placed.join(shipped, "order_id", "left")
        .withColumn("hours", (F.unix_micros("shipped_at") - F.unix_micros("placed_at")) / 3_600_000_000)
        .select(
            "order_id",
            "placed_at",
            "shipped_at",
            "hours",
            (F.weekday(day) * 24 + hour).cast("double").alias("hour_of_week"),
            hour.cast("double").alias("hour"),
            F.weekday(day).cast("double").alias("weekday"),
            F.month(day).cast("double").alias("month"),
            F.day(day).cast("double").alias("day_of_month"),
            F.coalesce(F.col("total").cast("double"), F.lit(-1.0)).alias("total"),
        )
    )


def fit_shipping_time(training: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """A tree that groups orders of similar shipping time, and the median hours of each of its leaves.

    The tree is fitted on the logarithm, so that a few very late orders don't decide its branches. A
    leaf promises its median, which is the guess with the smallest mean error.
    """
    leaf_size = max(10, training.count() // 1000)
    tree = DecisionTreeRegressor(labelCol="log_hours", leafCol="leaf", predictionCol="log_prediction", maxDepth=9, maxBins=168, minInstancesPerNode=leaf_size, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]).fit(
        training.withColumn("log_hours", F.log1p(F.greatest("hours", F.lit(0.0))))
    )
    medians = model.transform(training).groupBy("leaf").agg(F.percentile_approx("hours", 0.5, 10_000).alias("median"))
    return model, medians.select("leaf", F.greatest("median", F.lit(0.0)).alias("predicted_hours"))


def predict_shipping_time(examples: DataFrame, path: str, learn_before: dt.datetime = LEARN_BEFORE) -> DataFrame:
    """(order_id, predicted_hours) of every order placed from ``learn_before`` on, learned from orders shipped before it.

    The tree, its leaves' medians and a line with both mean errors, its own and that of always guessing the
    median, are saved under ``path``.
    """
    spark, cut = examples.sparkSession, F.lit(learn_before)
    examples.write.parquet(f"{path}/examples")
    examples = spark.read.schema(examples.schema).parquet(f"{path}/examples")
    training, new = examples.where(F.col("shipped_at") < cut), examples.where(F.col("placed_at") >= cut)
    guess = training.agg(F.percentile_approx("hours", 0.5, 10_000)).first()[0]
    if guess is None:
        # Nothing has shipped yet, so there is nothing to promise from.
        return new.select("order_id", F.lit(0.0).alias("predicted_hours"))
    model, medians = fit_shipping_time(training)
    model.save(f"{path}/tree")
    medians.write.parquet(f"{path}/medians")
    medians = spark.read.parquet(f"{path}/medians")
    predicted = (
        model.transform(new)
        .join(medians, "leaf", "left")
        .select("order_id", "hours", F.coalesce("predicted_hours", F.lit(max(guess, 0.0))).alias("predicted_hours"))
    )
    errors = predicted.agg(
        F.avg(F.abs(F.col("hours") - F.col("predicted_hours"))).alias("mean_error"), F.avg(F.abs(F.col("hours") - guess)).alias("median_guess_error")
    )
    errors.select(F.to_json(F.struct("*")).alias("metrics")).coalesce(1).write.text(f"{path}/metrics")
    return predicted.select("order_id", "predicted_hours")


def run_shipping_time_model(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return predict_shipping_time(shipping_examples(x.purchase_order, x.order_status_change), work_dir(spark, "shipping_model"))


# --- share of orders still unshipped ----------------------------------------------

def unshipped_share_by_age(orders: DataFrame, changes: DataFrame, shopper: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per city and age in hours, the share of orders that are not shipped yet (product-limit estimate).

    An order that is still open at ``as_of``, or was cancelled, counts for as long as it waited. So the
    share is right although the newest orders have had little time to ship.
    """
    until = F.lit(as_of)
    ended = F.col("status").isin("SHIPPED", "COMPLETED", "CANCELLED") & (F.col("changed_at") < until)
    ends = (
        changes.where(ended)
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("ended_at"), F.min(F.when(F.col("status") != "CANCELLED", F.col("changed_at"))).alias("shipped_at"))
    )
    placed = orders.where(F.col("order_date") < until)
    starts = placed.groupBy("order_id").agg(F.min("order_date").alias("placed_at"), F.collect_set(F.struct("customer_id")).alias("buyers"))
    waits = (
        starts.join(ends, "order_id", "left")
        .select(
            F.explode("buyers.customer_id").alias("customer_id"),
            F.greatest(F.lit(0), F.floor((F.unix_micros(F.coalesce("ended_at", until)) - F.unix_micros("placed_at")) / 3_600_000_000)).cast("int").alias("hours"),
            F.coalesce(F.col("shipped_at") == F.col("ended_at"), F.lit(False)).alias("shipped"),
        )
        # Summed per customer first, so that one with very many orders is no hot key of the join.
        .groupBy("customer_id", "hours")
        .agg(F.count("*").alias("orders"), F.count_if("shipped").alias("shipped"))
    )
    cities = shopper.select("customer_id", "city").dropDuplicates(["customer_id"])
    ages = waits.join(cities, "customer_id", "left").groupBy("city", "hours").agg(F.sum("orders").alias("orders"), F.sum("shipped").alias("shipped"))
    # One row per city and hour: a bounded series.
    oldest_first = Window.partitionBy("city").orderBy(F.desc("hours"))
    still = ages.withColumn("waiting", F.sum("orders").over(oldest_first)).where("shipped > 0")
    so_far = Window.partitionBy("city").orderBy("hours")
    stays = 1 - F.col("shipped") / F.col("waiting")
    # The logarithm of nothing left is null, and nothing is left from there on.
    share = F.when(F.min(stays).over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(stays > 0, F.log(stays))).over(so_far)))
    return still.select("city", "hours", "waiting", "shipped", share.alias("unshipped_share"))


def run_unshipped_share_by_age(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return unshipped_share_by_age(x.purchase_order, x.order_status_change, x.shopper)


UNSHIPPED_SHARE_BY_AGE_SQL = """
WITH placed AS (SELECT order_id, min(order_date) AS placed_at FROM purchase_order WHERE order_date < '2026-01-01 00:00:00+00' GROUP BY 1),
buyers AS (SELECT DISTINCT order_id, customer_id FROM purchase_order WHERE order_date < '2026-01-01 00:00:00+00'),
ended AS (SELECT order_id, min(changed_at) AS ended_at FROM order_status_change
          WHERE status IN ('SHIPPED', 'COMPLETED', 'CANCELLED') AND changed_at < '2026-01-01 00:00:00+00' GROUP BY 1),
waits AS (
  SELECT s.city, greatest(0, floor((epoch_us(coalesce(e.ended_at, '2026-01-01 00:00:00+00'::TIMESTAMPTZ)) - epoch_us(p.placed_at)) / 3.6e9))::INT AS hours,
         EXISTS (SELECT 1 FROM order_status_change c WHERE c.order_id = p.order_id AND c.changed_at = e.ended_at AND c.status IN ('SHIPPED', 'COMPLETED')) AS shipped
  FROM placed p JOIN buyers b USING (order_id) LEFT JOIN ended e USING (order_id)
  LEFT JOIN (SELECT DISTINCT customer_id, city FROM shopper) s ON s.customer_id = b.customer_id),
ages AS (SELECT city, hours, count(*) AS orders, count(*) FILTER (shipped) AS shipped FROM waits GROUP BY 1, 2),
still AS (SELECT *, sum(orders) OVER (PARTITION BY city ORDER BY hours DESC) AS waiting FROM ages)
SELECT city, hours, waiting::BIGINT AS waiting, shipped, product(1 - shipped / waiting) OVER (PARTITION BY city ORDER BY hours) AS unshipped_share
FROM still WHERE shipped > 0
"""
