"""Which past buyers will order again soon, learned from how buyers behaved in earlier periods."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import work_dir
from tendero.sources.tables import Extracts

CUT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAYS = 90
#: Earlier periods to learn from: a year, so that each season is in it.
PERIODS = 4
FEATURES = ["orders_ever", "orders_year", "orders_quarter", "days_since_last", "days_since_first", "account_days"]


def return_examples(orders: DataFrame, shopper: DataFrame, cut: dt.datetime = CUT) -> DataFrame:
    """One row per customer and moment: what was known of them then, and whether they ``returned`` within 90 days.

    The moments are ``cut`` and those 90, 180, 270 and 360 days before it. Only customers with an order before the moment
    have a row. Order status is not used, as it may have changed since.
    """
    moments = F.array(*(F.lit(cut - dt.timedelta(days=DAYS * n)) for n in range(PERIODS + 1)))
    rows = orders.where("customer_id is not null and order_date is not null").select("customer_id", "order_id", "order_date").distinct()
    age = (F.unix_micros("moment") - F.unix_micros("order_date")) / 86_400_000_000
    rows = rows.select("*", F.explode(moments).alias("moment")).withColumn("age", age).where((F.col("age") > -DAYS))
    count = lambda condition: F.count_if(condition).cast("double")
    past = F.when(F.col("age") > 0, F.col("age"))
    known = rows.groupBy("customer_id", "moment").agg(
        F.count_distinct(F.when(F.col("age") > 0, F.col("order_id"))).cast("double").alias("orders_ever"),
        count((F.col("age") > 0) & (F.col("age") <= 365)).alias("orders_year"),
        count((F.col("age") > 0) & (F.col("age") <= DAYS)).alias("orders_quarter"),
        F.min(past).alias("days_since_last"),
        F.max(past).alias("days_since_first"),
        F.bool_or(F.col("age") <= 0).cast("double").alias("returned"),
    )
    joined = shopper.groupBy("customer_id").agg(F.min("created_at").alias("created_at"))
    days = (F.unix_micros("moment") - F.unix_micros("created_at")) / 86_400_000_000
    # An account that is unknown, or newer than the moment, is taken to be as old as its first order.
    account = F.coalesce(F.when(days > 0, days), F.col("days_since_first")).alias("account_days")
    known = known.where("orders_ever > 0").join(joined, "customer_id", "left").select(*known.columns, account)
    return known.select("customer_id", "moment", "returned", F.col("orders_ever").alias("orders"), *(F.log1p(c).alias(c) for c in FEATURES))


def predict_returns(examples: DataFrame, path: str, cut: dt.datetime = CUT) -> DataFrame:
    """(customer_id, p_return) of every customer with an order before ``cut``, learned from the earlier periods.

    The examples, the model and a line of metrics are saved under ``path``, a new folder: the area under the ROC
    curve, that of ranking customers by their number of orders, and the expected and actual number who return.
    Without earlier buyers to learn from, every probability is 0.5.
    """
    spark = examples.sparkSession
    examples.write.parquet(f"{path}/examples")
    examples = spark.read.schema(examples.schema).parquet(f"{path}/examples")
    training, now = examples.where(F.col("moment") < F.lit(cut)), examples.where(F.col("moment") == F.lit(cut))
    if training.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("p_return"))
    learn = LogisticRegression(labelCol="returned", regParam=1e-4)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learn]).fit(training)
    model.save(f"{path}/model")
    scored = model.transform(now).withColumn("p_return", vector_to_array("probability")[1])
    area = lambda column: BinaryClassificationEvaluator(labelCol="returned", rawPredictionCol=column).evaluate(scored)
    sums = scored.agg(F.sum("p_return").alias("expected"), F.sum("returned").alias("actual"))
    metrics = sums.select("*", F.lit(area("p_return")).alias("area"), F.lit(area("orders")).alias("area_by_orders"))
    metrics.select(F.to_json(F.struct("*")).alias("metrics")).coalesce(1).write.text(f"{path}/metrics")
    return scored.select("customer_id", "p_return")


def run_customer_return_model(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return predict_returns(return_examples(x.purchase_order, x.shopper), work_dir(spark, "return_model"))
