import json

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F
from tendero.plans.recommendations import LISTED, TASTE_WEIGHT, contenders, recommend
from tendero.session import work_dir


def test_buyers_of_everything_and_no_history(spark):
    # Made-up shop: customer 1 has bought all that anyone bought, and products 8 and 9 were never sold.
    rows = [(1, p, "2024-01-01") for p in range(8)] + [(c, c % 5, "2024-01-02") for c in range(2, 9)] + [(99, 3, "2025-06-01")]
    history = spark.createDataFrame(rows, "customer_id long, product_id long, day string").selectExpr("customer_id", "product_id", "timestamp(day) AS order_date")
    catalog = spark.createDataFrame([(p,) for p in range(10)], "product_id long")
    got = recommend(history, catalog, work_dir(spark, "recommend_test")).collect()
    assert sorted(r.product_id for r in got if r.customer_id == 1) == [8, 9]
    assert {r.customer_id for r in got} == set(range(1, 9))
    assert recommend(history.limit(0), catalog, work_dir(spark, "recommend_test")).count() == 0


def test_meets_only_products_that_can_reach_the_mark(spark):
    # Made-up shop: 40 popular products that most customers buy from, and 400 that few buy.
    rows = [(c, (c * k * k + k) % 40 if k < 6 else 40 + (c * 7 + k) % 400) for c in range(300) for k in range(8)]
    history = spark.createDataFrame(sorted(set(rows)), "customer_id long, product_id long").withColumn("order_date", F.timestamp_seconds(F.lit(0)))
    path = work_dir(spark, "recommend_test")
    listed = recommend(history, history, path).collect()
    model = ALSModel.load(f"{path}/model")
    number = {c: {i: n for n, i in enumerate(sorted({r[k] for r in rows}), 1)} for k, c in enumerate(("customer", "product"))}
    buyers, products = ({r.id: r.features for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    sold = {p: sum(r[1] == p for r in set(rows)) for p in number["product"]}
    most = max(sold.values())

    def score(c, p):
        return sold[p] / most + TASTE_WEIGHT * sum(x * y for x, y in zip(buyers[number["customer"][c]], products[number["product"][p]]))

    for c in range(0, 300, 10):
        best = sorted((score(c, p) for p in sold if (c, p) not in set(rows)), reverse=True)[:LISTED]
        assert [score(c, r.product_id) for r in sorted((r for r in listed if r.customer_id == c), key=lambda r: r.rank)] == pytest.approx(best, abs=1e-5)

    marks = spark.createDataFrame([(c, n, 8, 0.5) for c, n in number["customer"].items()], "customer_id long, customer int, n_bought int, mark double")
    placed = [(p, number["product"][p], i, sold[p] / most) for i, p in enumerate(sorted(sold, key=lambda p: (-sold[p], p)), 1)]
    placed = spark.createDataFrame(placed, "product_id long, product int, place long, popularity double")
    assert contenders(model, marks, placed).count() < len(buyers) * len(products) / 10
