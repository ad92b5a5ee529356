import bisect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shop_helpers import duck
from tendero.plans import sketches as SK


def test_distinct_buyers_within_bounds(spark, folder):
    got = {r.month: (r.orders, r.buyers_estimate) for r in SK.run_approx_distinct_buyers_by_month(spark, folder).collect()}
    want = duck(folder).execute(
        "SELECT strftime(order_date AT TIME ZONE 'UTC', '%Y-%m'), count(DISTINCT order_id), count(DISTINCT customer_id) "
        "FROM purchase_order GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in want}
    for m, orders, buyers in want:
        assert got[m][0] == orders
        if buyers <= 100:
            assert got[m][1] == buyers
        else:
            assert abs(got[m][1] - buyers) <= 0.03 * buyers


def _rank_ok(values, v, p):
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    # Some 1-based position of v (lo+1 .. hi) lies within 0.01 n of p n; a group
    # smaller than 100 cannot do better than the nearest whole position.
    slack = max(0.01 * n, 1.0)
    return v in set(values[lo:hi]) and (lo + 1 - slack <= p * n <= hi + slack)


def test_order_total_quantiles(spark, folder):
    rows = SK.run_approx_order_total_quantiles(spark, folder).orderBy("p").collect()
    totals = sorted(r[0] for r in duck(folder).execute(
        "SELECT total_amount FROM (SELECT DISTINCT order_id, total_amount FROM purchase_order) WHERE total_amount IS NOT NULL"
    ).fetchall())
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(totals, r.total_amount, r.p)
    assert [r.total_amount for r in rows] == sorted(r.total_amount for r in rows)


def test_payment_delay_percentiles(spark, folder):
    rows = SK.run_approx_payment_delay_percentiles(spark, folder).collect()
    exact = duck(folder).execute(
        "WITH o AS (SELECT order_id, min(order_date) AS placed FROM purchase_order GROUP BY order_id) "
        "SELECT p.payment_method, (epoch_us(p.payment_date) - epoch_us(o.placed)) / 1e6 "
        "FROM (SELECT DISTINCT * FROM order_payment) p JOIN o ON p.order_id = o.order_id"
    ).fetchall()
    by_method = {}
    for m, d in exact:
        by_method.setdefault(m, []).append(d)
    assert {(r.payment_method, r.p) for r in rows} == {(m, p) for m in by_method for p in (0.5, 0.95)}
    for r in rows:
        vals = sorted(by_method[r.payment_method])
        assert r.attempts == len(vals)
        assert _rank_ok(vals, r.delay_seconds, r.p)


def test_top_counters_cap_is_exercised(spark):
    # Many distinct products in one task: the counters keep only the top ones.
    df = spark.range(0, 50_000, numPartitions=2).select(
        F.when(F.col("id") % 10 == 0, F.lit(1)).otherwise(F.col("id") + 100).cast("bigint").alias("product_id")
    )
    got = {r.product_id: r.lines_estimate for r in SK.approx_top_products(df, 0.05).collect()}
    assert list(got) == [1] and abs(got[1] - 5000) <= 50
