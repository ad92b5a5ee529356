"""Learned jobs: payment rejection scoring and weekly category demand forecasts.

The rejection model is a Spark ML pipeline trained on the executors. The
forecast fits one small model per category on that category's weekly
series; each series holds one row per week, so its size is bounded by the
calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.periods import utc_day
from tendero.functions.text import fold_label
from tendero.session import checkpoint_root, work_dir
from tendero.sources.tables import Extracts

SPLIT_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


# --- payment rejection -------------------------------------------------------

def rejection_examples(payment: DataFrame, orders: DataFrame, shopper: DataFrame) -> DataFrame:
    """Labelled attempts with the features the model may use.

    Only the attempt's method and time, its order's total and date (for the
    split), and the shopper's city and sign-up time are taken; never the
    order's status or other attempts.
    """
    order_facts = orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("total_amount").alias("total_amount"),
        F.min("customer_id").alias("customer_id"),
    )
    shoppers = shopper.groupBy("customer_id").agg(F.min("city").alias("city"), F.min("created_at").alias("created_at"))
    labelled = payment.distinct().where(F.col("payment_status").isin("APPROVED", "REJECTED"))
    x = labelled.join(order_facts, "order_id").join(shoppers, "customer_id", "left")
    ts = F.col("payment_date")
    return x.select(
        "payment_id",
        "order_date",
        (F.col("payment_status") == F.lit("REJECTED")).cast("double").alias("label"),
        F.coalesce(F.col("payment_method"), F.lit("(none)")).alias("method"),
        F.coalesce(fold_label(F.col("city")), F.lit("(none)")).alias("city_key"),
        F.hour(F.to_utc_timestamp(ts, F.current_timezone())).cast("double").alias("hour"),
        F.dayofweek(utc_day(ts)).cast("double").alias("weekday"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(-1.0)).alias("total"),
        F.coalesce(
            ((F.unix_micros(ts) - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)), F.lit(-1.0)
        ).alias("account_age_days"),
        F.coalesce(F.year(utc_day("created_at")).cast("double"), F.lit(-1.0)).alias("signup_year"),
    )


def rejection_pipeline() -> Pipeline:
    index = StringIndexer(inputCols=["method", "city_key"], outputCols=["method_i", "city_i"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["method_i", "city_i"], outputCols=["method_v", "city_v"], handleInvalid="keep")
    features = VectorAssembler(
        inputCols=["method_v", "city_v", "hour", "weekday", "total", "account_age_days", "signup_year"],
        outputCol="features",
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=7)
    return Pipeline(stages=[index, onehot, features, gbt])


def train_rejection_model(examples: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame, float]:
    """Train on attempts of orders placed before 2025, score the rest; return (model, scores, held-out AUC)."""
    train = examples.where(F.col("order_date") < F.lit(SPLIT_AT))
    held_out = examples.where(F.col("order_date") >= F.lit(SPLIT_AT))
    model = rejection_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    scores = scored.select("payment_id", vector_to_array("probability")[1].alias("p_rejected"))
    return model, scores, auc


def run_payment_rejection_model(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    out = work_dir(spark, "rejection_model")
    examples = rejection_examples(x.order_payment, x.purchase_order, x.shopper).checkpoint(eager=True)
    _, scores, auc = train_rejection_model(examples, f"{out}/model")
    spark.createDataFrame([(json.dumps({"held_out_auc": auc}),)], "metrics string").coalesce(1).write.mode("errorifexists").text(
        f"{out}/metrics"
    )
    return scores


# --- weekly demand ------------------------------------------------------------

def weekly_units(order_line: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units per category and UTC week (weeks start on Monday) over distinct lines.

    Only whole weeks are kept: the last week is dropped when the data ends
    before it does.
    """
    weeks = orders.select("order_id", F.date_trunc("week", F.to_utc_timestamp(F.col("order_date"), F.current_timezone())).cast("date").alias("week")).distinct()
    last_day = orders.agg(F.max(utc_day("order_date")).alias("last")).first().last
    per_product = (
        order_line.join(weeks, "order_id").distinct().groupBy("week", "product_id").agg(F.sum("quantity").alias("units"))
    )
    cats = catalog.select("product_id", "category").distinct()
    per_cat = per_product.join(cats, "product_id").groupBy("category", "week").agg(F.sum("units").cast("double").alias("units"))
    if last_day is not None:
        per_cat = per_cat.where(F.date_add(F.col("week"), 6) <= F.lit(last_day))
    return per_cat


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("forecast_units", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
    ]
)


def _holt(y: np.ndarray, alpha: float, beta: float, phi: float) -> tuple[float, float, float]:
    """Damped-trend exponential smoothing; returns (level, trend, one-step squared error)."""
    level, trend, sse = float(y[0]), 0.0, 0.0
    for v in y[1:]:
        pred = level + phi * trend
        sse += (v - pred) ** 2
        new_level = alpha * v + (1 - alpha) * pred
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        level = new_level
    return level, trend, sse


# Smoothing grid: level weight, trend weight (0 gives plain smoothing) and trend damping.
SMOOTHING_GRID = [(a, b, phi) for a in (0.05, 0.1, 0.2, 0.3, 0.5) for b in (0.0, 0.05, 0.1) for phi in (0.8, 0.9, 0.98)]


def _forecast_category(horizon: int, last_week):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        # A category that stopped selling has sold nothing since, up to the last week of the data.
        full = pd.date_range(pdf["week"].min(), last_week, freq="7D")
        series = pdf.set_index(pd.to_datetime(pdf["week"]))["units"].reindex(full, fill_value=0.0)
        y = series.to_numpy(dtype=float)
        alpha, beta, phi = min(SMOOTHING_GRID, key=lambda g: _holt(y, *g)[2]) if len(y) > 2 else (0.5, 0.0, 0.9)
        level, trend, _ = _holt(y, alpha, beta, phi)
        last = full[-1]
        steps = range(1, horizon + 1)
        return pd.DataFrame(
            {
                "category": pdf["category"].iloc[0],
                "week": [(last + pd.Timedelta(days=7 * h)).date() for h in steps],
                "forecast_units": [max(0.0, level + sum(phi**i for i in range(1, h + 1)) * trend) for h in steps],
                "alpha": alpha,
                "beta": beta,
            }
        )

    return fit


def forecast_weekly_demand(weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Next ``horizon`` weeks of units per category from damped-trend smoothing fitted per category.

    The smoothing weights are chosen per category by one-step-ahead error on
    its own history.
    """
    last_week = weekly.agg(F.max("week")).first()[0]
    return weekly.groupBy("category").applyInPandas(_forecast_category(horizon, last_week), FORECAST_SCHEMA)


def run_weekly_category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    checkpoint_root(spark)
    weekly = weekly_units(x.order_line, x.purchase_order, x.catalog_product).checkpoint(eager=True)
    return forecast_weekly_demand(weekly)
