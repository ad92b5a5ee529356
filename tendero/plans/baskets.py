"""Sets of any number of products that are bought together, and what they suggest for a filled cart."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.plans.reports import basket_pairs
from tendero.session import work_dir
from tendero.sources.tables import Extracts

SETS = "items array<bigint>, orders bigint"


def frequent_sets(baskets: DataFrame, least: int, path: str) -> DataFrame:
    """(``items``, ``orders``): every set of products that at least ``least`` baskets hold, items ascending.

    ``baskets`` has distinct (``order_id``, ``product_id``) rows. Sets grow by one product at a time, and only frequent
    ones go on: a basket's set is joined with the frequent pairs in the same basket that start with its last product.
    That join is keyed by basket and product, so a basket of any size is spread over many tasks.
    (Prefix trees would need each basket as one path, and long paths overflow the stack.)
    Sets are written under ``path``, a new folder, as are the baskets' rows of each size, for the next one.
    """
    spark = baskets.sparkSession
    single = baskets.groupBy(F.array("product_id").alias("items")).agg(F.count("*").alias("orders")).where(F.col("orders") >= least)
    single.write.mode("errorifexists").parquet(f"{path}/sets/size=1")
    frequent = spark.read.schema(SETS).parquet(f"{path}/sets/size=1").select(F.col("items")[0].alias("product_id"))
    grown = basket_pairs(baskets.join(frequent, "product_id", "left_semi")).select(
        "order_id", F.array("product_a", "product_b").alias("items"), F.col("product_b").alias("last")
    )
    for size in itertools.count(2):
        sets, rows = f"{path}/sets/size={size}", f"{path}/rows/size={size}"
        grown.groupBy("items").agg(F.count("*").alias("orders")).where(F.col("orders") >= least).write.mode("errorifexists").parquet(sets)
        found = spark.read.schema(SETS).parquet(sets)
        if found.isEmpty():
            return spark.read.schema(SETS).parquet(f"{path}/sets").select("items", "orders")
        grown.join(found, "items", "left_semi").write.mode("errorifexists").parquet(rows)
        held = spark.read.schema(grown.schema).parquet(rows)
        if size == 2:
            pairs = held.select("order_id", F.col("items")[0].alias("last"), F.col("last").alias("next"))
        grown = held.join(pairs, ["order_id", "last"]).select("order_id", F.array_append("items", F.col("next")).alias("items"), F.col("next").alias("last"))


def product_association_rules(order_line: DataFrame, path: str, min_orders: int = 20, min_share: float = 0.0005) -> DataFrame:
    """For every frequent set of two or more products, one rule per product: the others suggest it.

    A set is frequent if at least ``min_orders`` baskets, and ``min_share`` of all, hold all of it. ``confidence`` is
    the share of baskets with the ``antecedent`` that also hold the ``consequent``; ``lift`` compares that with all baskets.
    ``path`` is a new folder for the sets.
    """
    baskets = order_line.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    total = baskets.select("order_id").distinct().count()
    least = max(min_orders, math.ceil(min_share * total - 1e-9), 1)
    sets = frequent_sets(baskets, least, path)

    rules = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("with_antecedent"))
    consequents = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    confidence = F.col("orders") / F.col("with_antecedent")
    return (
        rules.join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .select("antecedent", "consequent", "orders", confidence.alias("confidence"), (confidence * total / F.col("with_consequent")).alias("lift"))
    )


def run_product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return product_association_rules(Extracts(spark, folder).order_line, work_dir(spark, "product_sets"))
