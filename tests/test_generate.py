import tempfile

import pytest
from pyspark.sql import functions as F

from shop_helpers import check_against_sql
from tendero.plans import generate as G

CASES = [
    ("generate_customers", G.run_generate_customers, G.GENERATE_CUSTOMERS_SQL),
    ("generate_products", G.run_generate_products, G.GENERATE_PRODUCTS_SQL),
    ("generate_orders", G.run_generate_orders, G.GENERATE_ORDERS_SQL),
    ("generate_order_items", G.run_generate_order_items, G.GENERATE_ORDER_ITEMS_SQL),
    ("generate_payments", G.run_generate_payments, G.GENERATE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small, name, job, sql):
    check_against_sql(job(spark, small), small, sql)


def _shares(df, col):
    n = df.count()
    return {r[0]: r[1] / n for r in df.groupBy(col).count().collect()}


def test_shares_and_ranges(spark):
    n = 100_000
    c = G.generate_customers(spark, n, seed=7)
    shares = _shares(c, "city")
    for i, city in enumerate(G.CITIES):
        w = 1 / 18 if i in (0, 9) else 1 / 9
        assert abs(shares[city] - w) < 0.005
    years = _shares(c.select(F.floor((F.lit(G.AS_OF) .cast("long") - F.col("created_at").cast("long")) / (365.25 * 86400)).alias("y")), "y")
    for y in range(8):
        assert abs(years.get(y, 0) - 1 / 8) < 0.005
    o = G.generate_orders(spark, n, 1000, seed=7)
    st = _shares(o, "status")
    for s, w in zip(G.ORDER_STATUSES, [1 / 8, 1 / 4, 1 / 4, 1 / 4, 1 / 8]):
        assert abs(st[s] - w) < 0.005
    lo, hi = o.agg(F.min("total_amount"), F.max("total_amount")).first()
    assert float(lo) >= 10 and float(hi) <= 810
    p = G.generate_payments(o, seed=7)
    ps = _shares(p, "payment_status")
    assert abs(ps["REJECTED"] - 0.5) < 0.005
    assert p.count() == 80_000


def test_same_seed_same_rows_other_seed_other_rows(spark):
    a = G.generate_products(spark, 500, seed=1).collect()
    b = G.generate_products(spark, 500, seed=1).repartition(7).orderBy("product_id").collect()
    c = G.generate_products(spark, 500, seed=2).collect()
    assert a == b
    assert a != c


def test_dataset_is_written_checked_and_counted(spark):
    target = tempfile.mkdtemp(prefix="tendero-test-")
    rows = {r.table: r.rows for r in G.write_dataset(spark, target, 200, 50, 1000).collect()}
    assert rows == {"customer": 200, "product": 50, "orders": 1000, "order_item": 4000, "payment": 800}
    assert spark.read.parquet(f"{target}/_profile").count() > 0
    # A second run never replaces stored tables; into a new folder it writes the same rows.
    with pytest.raises(Exception):
        G.write_dataset(spark, target, 200, 50, 1000)
    other = tempfile.mkdtemp(prefix="tendero-test-")
    again = {r.table: r.rows for r in G.write_dataset(spark, other, 200, 50, 1000).collect()}
    assert again == rows
    for t in rows:
        a, b = spark.read.parquet(f"{target}/{t}"), spark.read.parquet(f"{other}/{t}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
