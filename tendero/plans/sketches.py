"""Cheap statistics for very large tables: estimated distinct counts,
quantiles and heavy hitters.

Each estimate comes from a mergeable summary built per task and combined in
the shuffle: theta sketches for distinct counts, Greenwald-Khanna
summaries for quantiles, and per-task top-k counters for heavy hitters. The
shuffled data is bounded by the summary size, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.periods import utc_month
from tendero.session import checkpoint_root
from tendero.sources.tables import Extracts

# Distinct-count sketches keep up to 2^16 values: exact until then, within about 0.4% beyond.
THETA_LOG_SIZE = 16
# Percentile summaries keep about 1/accuracy rank error.
PERCENTILE_ACCURACY = 10_000


def estimated_distinct(value: Column) -> Column:
    """Aggregate estimate of the distinct non-null values, exact for small sets."""
    sketch = F.theta_sketch_agg(value.cast("string"), THETA_LOG_SIZE)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def approx_distinct_buyers_by_month(orders: DataFrame) -> DataFrame:
    """Per UTC month: exact distinct orders and an estimate of distinct buyers, in one scan."""
    return orders.groupBy(utc_month("order_date").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"), estimated_distinct(F.col("customer_id")).alias("buyers_estimate")
    )


def approx_order_total_quantiles(orders: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Estimated quantiles of order totals over distinct (order, total) pairs."""
    probs = [float(p) for p in probabilities]
    totals = orders.select("order_id", "total_amount").distinct().where(F.col("total_amount").isNotNull())
    q = totals.agg(F.percentile_approx("total_amount", probs, PERCENTILE_ACCURACY).alias("q"))
    return q.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"), "q"
    ).select(F.col("p").cast("double").alias("p"), F.element_at("q", F.col("i") + 1).cast("decimal(12,2)").alias("total_amount"))


def approx_payment_delay_percentiles(payment: DataFrame, orders: DataFrame, probabilities=(0.5, 0.95)) -> DataFrame:
    """Estimated percentiles of seconds from order to payment attempt, per method."""
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("placed"))
    delays = payment.distinct().join(placed, "order_id").select(
        "payment_method",
        ((F.unix_micros("payment_date") - F.unix_micros("placed")) / F.lit(1_000_000.0)).alias("delay"),
    )
    probs = [float(p) for p in probabilities]
    per_method = delays.groupBy("payment_method").agg(
        F.percentile_approx("delay", probs, PERCENTILE_ACCURACY).alias("q"), F.count(F.lit(1)).alias("attempts")
    )
    return per_method.select(
        "payment_method", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"), "q", "attempts"
    ).select(
        "payment_method",
        F.col("p").cast("double").alias("p"),
        F.element_at("q", F.col("i") + 1).cast("double").alias("delay_seconds"),
        "attempts",
    )


_COUNTER_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("lines", T.LongType())])


def _partition_top_counts(counters: int):
    """Top ``counters`` products of one task by line count, plus the task's row total.

    Any product left out has at most n/(counters + 1) lines in this task, which bounds the
    undercount of every merged estimate by N/(counters + 1). The total travels as the row
    with a null product id.
    """

    def top_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total = pd.Series(dtype="int64"), 0
        for b in batches:
            total += len(b)
            counts = counts.add(b["product_id"].value_counts(), fill_value=0)
        top = counts.nlargest(counters)
        rows = {"product_id": [*top.index.astype("int64"), None], "lines": [*top.astype("int64"), total]}
        yield pd.DataFrame(rows).astype({"product_id": "Int64", "lines": "int64"})

    return top_counts


def approx_top_products(order_line: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with estimated line counts.

    One pass: each task keeps its own top counters, and the counters are summed per product
    in the shuffle. With 20 / share counters, and 2000 at least, estimates undercount by under
    0.05 ``share`` N and 0.0005 N. A product is reported when its estimate reaches ``share``
    N less that slack, so every product with at least ``share`` is found and none below 0.9 ``share`` is.
    """
    counters = max(2000, math.ceil(20 / share))
    merged = (
        order_line.select("product_id")
        .mapInPandas(_partition_top_counts(counters), _COUNTER_SCHEMA)
        .groupBy("product_id")
        .agg(F.sum("lines").alias("lines"))
    )
    checkpoint_root(order_line.sparkSession)
    merged = merged.checkpoint(eager=True)
    n = merged.where(F.col("product_id").isNull()).select("lines").first()
    total = int(n.lines) if n and n.lines is not None else 0
    threshold = share * total - total / (counters + 1)
    return merged.where(F.col("product_id").isNotNull() & (F.col("lines") >= F.lit(threshold))).select(
        "product_id", F.col("lines").cast("bigint").alias("lines_estimate")
    )


# --- runners over an extract folder ---------------------------------------

def run_approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_by_month(Extracts(spark, folder).purchase_order)


def run_approx_order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_total_quantiles(Extracts(spark, folder).purchase_order)


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(Extracts(spark, folder).order_line)


def run_approx_payment_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return approx_payment_delay_percentiles(x.order_payment, x.purchase_order)
