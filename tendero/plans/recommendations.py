"""Product recommendations for past buyers, learned from who bought what.

Buyers and products are factorised as implicit feedback: what counts is whether a customer bought a
product, not how often. Each buyer then gets the products that suit them best and that they have
not bought yet, where a product's popularity counts most and the buyer's taste decides between
products of similar popularity.

Not every buyer is compared with every product. A buyer of n products has ten new ones among the n + 10 most
popular. The tenth best of those sets a mark, and taste adds at most the product of two vector lengths to a
product's popularity. So only the products that could reach the mark are looked at besides.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.operators.ranking import global_position
from tendero.session import work_dir
from tendero.sources.tables import Extracts

LEARN_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LISTED = 10
# How much a perfect fit adds to a product's popularity, which is 1 for the most popular one.
TASTE_WEIGHT = 0.1
# Steps in which lengths of taste vectors and scores are rounded to find who can reach a mark: four to a factor of two.
STEPS = 4
LOWEST_STEP = -20 * STEPS


def purchases(orders: DataFrame, order_line: DataFrame, catalog: DataFrame) -> DataFrame:
    """(customer_id, product_id, order_date): when each customer first bought each catalog product."""
    placed = orders.where("customer_id is not null").groupBy("order_id", "customer_id").agg(F.min("order_date").alias("order_date"))
    lines = order_line.select("order_id", "product_id").join(catalog.select("product_id").distinct(), "product_id", "left_semi")
    return lines.join(placed, "order_id").groupBy("customer_id", "product_id").agg(F.min("order_date").alias("order_date"))


def numbered(bought: DataFrame, column: str, number: str) -> DataFrame:
    """Small whole numbers for the ids, which the factorisation needs."""
    return global_position(bought.select(column).distinct(), [F.asc(column)], number).withColumn(number, F.col(number).cast("int"))


def fit_taste(bought: DataFrame) -> ALSModel:
    """Factorise (customer, product) pairs of bought products."""
    als = ALS(rank=8, maxIter=8, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=7, userCol="customer", itemCol="product", ratingCol="bought")
    return als.fit(bought.withColumn("bought", F.lit(1.0)))


def best_unbought(candidates: DataFrame, bought: DataFrame) -> DataFrame:
    """(customer_id, rank, product_id, score): each customer's ten best candidates that they have not bought."""
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.join(bought, ["customer_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= LISTED)
        .select("customer_id", "rank", "product_id", "score")
    )


def with_popularity(products: DataFrame, bought: DataFrame) -> DataFrame:
    """``products`` with their ``popularity``, from 0 to 1, and their ``place`` by number of buyers."""
    counts = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    most = counts.agg(F.max("n")).first()[0]
    ranked = global_position(counts, [F.desc("n"), F.asc("product_id")], "place")
    return products.join(ranked, "product_id").select("product_id", "product", "place", (F.col("n") / most).alias("popularity"))


def popular_products(buyers: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, customer, product_id, product, popularity, score): the most popular products, ten more than each customer bought."""
    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_bought").cast("long") + LISTED))
    listed = buyers.select("customer_id", "customer", places.alias("place")).join(products, "place")
    return listed.select("customer_id", "customer", "product_id", "product", "popularity", (-F.col("place")).alias("score"))


def rated(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """(customer_id, product_id, score) of pairs that know their ``popularity``."""
    score = F.col("popularity") + TASTE_WEIGHT * F.col("prediction")
    return model.transform(pairs).select("customer_id", "product_id", score.alias("score"))


def _length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x * x))


def _step(value: Column) -> Column:
    """The step at or below ``value``. All very small values share the lowest one."""
    return F.when(value > 2.0 ** (LOWEST_STEP / STEPS), F.floor(F.log2(value) * STEPS)).otherwise(LOWEST_STEP).cast("int")


def contenders(model: ALSModel, marks: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of a buyer and a product beyond the buyer's n + 10 most popular ones that may score as high as the buyer's ``mark``.

    Buyers are put together by the length of their taste vector, rounded up. This and a product's own length
    bound its score for all of them, so buyers and products meet by steps of that bound.
    """
    lengths = model.userFactors.select(F.col("id").alias("customer"), (_step(_length("features")) + 1).alias("taste"))
    buyers = marks.join(lengths, "customer")
    tastes = F.broadcast(buyers.select("taste").distinct())
    # Scores are computed in single precision, so the bound is a little wider.
    bound = F.col("popularity") + TASTE_WEIGHT * 1.001 * F.pow(F.lit(2.0), F.col("taste") / STEPS) * F.col("length") + 1e-6
    bounded = products.join(model.itemFactors.select(F.col("id").alias("product"), _length("features").alias("length")), "product")
    bounded = bounded.crossJoin(tastes).withColumn("bound", bound).withColumn("step", _step(F.col("bound")))
    highest = bounded.agg(F.max("step")).first()[0]
    reached = buyers.withColumn("step", F.explode(F.sequence(_step(F.col("mark")), F.greatest(_step(F.col("mark")), F.lit(highest)))))
    beyond = (F.col("place") > F.col("n_bought") + LISTED) & (F.col("bound") >= F.col("mark"))
    return reached.join(bounded, ["taste", "step"]).where(beyond).select("customer_id", "customer", "product_id", "product", "popularity")


def suited_products(model: ALSModel, buyers: DataFrame, products: DataFrame, bought: DataFrame, path: str) -> DataFrame:
    """(customer_id, product_id, score): products among which are each buyer's ten best by popularity and taste.

    The best of the most popular ones are kept under ``path``.
    """
    popular = popular_products(buyers, products).drop("score")
    best = stored(best_unbought(rated(model, popular), bought), path)
    # Who has fewer than ten has bought nearly everything, and all the rest was among the most popular.
    marks = best.where(F.col("rank") == LISTED).select("customer_id", F.col("score").alias("mark")).join(buyers, "customer_id")
    return best.drop("rank").unionByName(rated(model, contenders(model, marks, products)))


def unsold_products(buyers: DataFrame, bought: DataFrame, catalog: DataFrame) -> DataFrame:
    """(customer_id, product_id, score): products that nobody bought, for buyers of almost everything else."""
    sold = bought.select("product_id").distinct()
    unsold = catalog.select("product_id").distinct().join(sold, "product_id", "left_anti").orderBy("product_id").limit(LISTED)
    ids = [r.product_id for r in unsold.collect()]
    short = buyers.where(F.col("n_bought") > sold.count() - LISTED)
    return short.select("customer_id", F.explode(F.array(*map(F.lit, ids)).cast("array<long>")).alias("product_id"), F.lit(float("-inf")).alias("score"))


def hit_share(listed: DataFrame, later: DataFrame) -> float:
    """The share of customers who buy something new later that buy a product listed for them."""
    hits = later.join(listed, ["customer_id", "product_id"], "left_semi").select("customer_id").distinct().count()
    return hits / (later.select("customer_id").distinct().count() or 1)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written once and read from there by every later step."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def recommend(history: DataFrame, catalog: DataFrame, path: str, learn_before: dt.datetime = LEARN_BEFORE) -> DataFrame:
    """Ten new products for every customer in ``history`` (see ``purchases``) who bought before ``learn_before``.

    The model and a line with both shares of hits, its own and that of recommending what is most
    popular, are saved under ``path``.
    """
    spark = history.sparkSession
    history = stored(history, f"{path}/purchases")
    old = history.where(F.col("order_date") < F.lit(learn_before)).select("customer_id", "product_id")
    if old.isEmpty():
        return spark.createDataFrame([], "customer_id long, rank int, product_id long")
    products = stored(with_popularity(numbered(old, "product_id", "product"), old), f"{path}/products")
    customers = numbered(old, "customer_id", "customer")
    buyers = stored(customers.join(old.groupBy("customer_id").agg(F.count("*").cast("int").alias("n_bought")), "customer_id"), f"{path}/buyers")
    model = fit_taste(old.join(products, "product_id").join(buyers, "customer_id").select("customer", "product"))
    model.save(f"{path}/model")
    candidates = suited_products(model, buyers, products, old, f"{path}/popular").unionByName(unsold_products(buyers, old, catalog))
    best_unbought(candidates, old).drop("score").write.parquet(f"{path}/recommendations")
    listed = spark.read.parquet(f"{path}/recommendations")
    later = history.where(F.col("order_date") >= F.lit(learn_before)).join(buyers, "customer_id", "left_semi")
    popular = best_unbought(popular_products(buyers, products), old)
    shares = {"hit_share": hit_share(listed, later), "popular_hit_share": hit_share(popular, later)}
    spark.createDataFrame([(json.dumps(shares),)], "metrics string").coalesce(1).write.text(f"{path}/metrics")
    return listed


def run_recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return recommend(purchases(x.purchase_order, x.order_line, x.catalog_product), x.catalog_product, work_dir(spark, "recommendations"))
