import pytest
from pyspark.sql import functions as F

from shop_helpers import check_against_sql
from tendero.plans import reports as R

CASES = [
    ("sales_by_city_by_year", R.run_sales_by_city_by_year, R.SALES_BY_CITY_BY_YEAR_SQL),
    ("daily_order_summary", R.run_daily_order_summary, R.DAILY_ORDER_SUMMARY_SQL),
    ("monthly_revenue_by_category", R.run_monthly_revenue_by_category, R.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    ("customer_lifetime_value", R.run_customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE_SQL),
    ("customer_rfm_segments", R.run_customer_rfm_segments, R.CUSTOMER_RFM_SEGMENTS_SQL),
    ("signup_cohort_retention", R.run_signup_cohort_retention, R.SIGNUP_COHORT_RETENTION_SQL),
    ("payment_method_mix_by_month", R.run_payment_method_mix_by_month, R.PAYMENT_METHOD_MIX_BY_MONTH_SQL),
    ("repeat_purchase_rate", R.run_repeat_purchase_rate, R.REPEAT_PURCHASE_RATE_SQL),
    ("order_status_by_month", R.run_order_status_by_month, R.ORDER_STATUS_BY_MONTH_SQL),
    ("category_price_bands", R.run_category_price_bands, R.CATEGORY_PRICE_BANDS_SQL),
    ("payment_retry_outcomes", R.run_payment_retry_outcomes, R.PAYMENT_RETRY_OUTCOMES_SQL),
    ("revenue_rollup_city_category", R.run_revenue_rollup_city_category, R.REVENUE_ROLLUP_CITY_CATEGORY_SQL),
    ("products_never_sold", R.run_products_never_sold, R.PRODUCTS_NEVER_SOLD_SQL),
    ("frequently_bought_together", R.run_frequently_bought_together, R.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    ("shared_email_accounts", R.run_shared_email_accounts, R.SHARED_EMAIL_ACCOUNTS_SQL),
    ("top_products_per_category", R.run_top_products_per_category, R.TOP_PRODUCTS_PER_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    check_against_sql(job(spark, folder), folder, sql)


def test_large_baskets_are_split_without_changing_pairs(spark):
    from collections import Counter
    from itertools import combinations

    # Made-up baskets: one of 60 products, one of 25, small ones and repeated
    # lines; a chunk size of 7 forces the large baskets into many cells.
    rows = [(1, p) for p in range(100, 160)] + [(2, p) for p in range(140, 165)]
    rows += [(3, 100), (3, 101), (3, 101), (4, 150), (5, 150), (5, 151), (5, 152)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = Counter((r.product_a, r.product_b) for r in R.basket_pairs(df.distinct(), chunk_size=7).collect())
    baskets = {}
    for o, p in set(rows):
        baskets.setdefault(o, set()).add(p)
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert got == want


def test_repeat_purchase_edges(spark):
    import datetime as dt

    # Made-up orders: customer 7 re-orders exactly 30 days later (counts for
    # 30 days), customer 8's second order comes 31 days later, customer 9
    # orders once, and a status re-send of one order does not count as a repeat.
    t0 = dt.datetime(2024, 3, 5, 10, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, 7, t0, "PAID", None), (2, 7, t0 + dt.timedelta(days=30), "PAID", None),
        (3, 8, t0, "PAID", None), (4, 8, t0 + dt.timedelta(days=31), "PAID", None),
        (5, 9, t0, "CREATED", None), (5, 9, t0, "PAID", None), (6, None, t0, "PAID", None),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date timestamp, status string, total_amount decimal(12,2)")
    got = [r.asDict() for r in R.repeat_purchase_rate(df).collect()]
    assert got == [{"cohort": "2024-03", "customers": 3, "repeat_30d": 1, "repeat_90d": 2, "repeat_365d": 2,
                    "rate_30d": 1 / 3, "rate_90d": 2 / 3, "rate_365d": 2 / 3}]


def test_price_bands_edges(spark):
    from decimal import Decimal as D

    # Made-up catalog and lines: a discounted line, a line at list price, a
    # null unit price, a product with a negative list price, an orphan line
    # and an exact repeat.
    catalog = spark.createDataFrame(
        [(1, "n", "A", D("40.00")), (2, "m", "A", D("-0.01")), (3, "k", "B", D("500.00"))],
        "product_id bigint, name string, category string, price decimal(12,2)",
    )
    lines = spark.createDataFrame(
        [(10, 1, 1, 2, D("30.00")), (11, 1, 1, 1, D("40.00")), (12, 2, 2, 1, None), (13, 3, 3, 3, D("500.00")),
         (13, 3, 3, 3, D("500.00")), (14, 4, 99, 1, D("5.00"))],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)",
    )
    got = {(r.category, r.price_band): (r.lines, r.units, r.revenue, r.discounted_lines) for r in R.category_price_bands(lines, catalog).collect()}
    assert got == {
        ("A", "under 50"): (2, 3, D("100.00"), 1),
        ("A", "unpriced"): (1, 1, None, 0),
        ("B", "500 and up"): (1, 3, D("1500.00"), 0),
    }


def test_next_match_splits_a_busy_key_and_keeps_ties_strict(spark):
    import random

    from tendero.operators.asof import next_match_time

    # Made-up events: key 1 is busy (400 rows, many at equal times), key 2 is
    # small, key 3 has no match at all; spread over 6 slices.
    rnd = random.Random(7)
    rows = [(1, rnd.randrange(0, 120), rnd.random() < 0.2) for _ in range(400)]
    rows += [(2, 5, False), (2, 5, True), (2, 9, False), (2, 11, True), (3, 1, False), (3, 2, False)]
    df = spark.createDataFrame(
        [(k, t, t if m else None) for k, t, m in rows], "k bigint, t bigint, m bigint"
    )
    from collections import Counter

    got = Counter((r.k, r.t, r.m, r.nxt) for r in next_match_time(df, "k", "t", "m", "nxt", partitions=6).collect())
    want = Counter(
        (k, t, t if m else None, min((t2 for k2, t2, m2 in rows if k2 == k and m2 and t2 > t), default=None))
        for k, t, m in rows
    )
    assert got == want
    # The busy key really is spread over several slices, so the carry across slices is exercised.
    spread = df.repartitionByRange(6, "k", "t").where("k = 1").select(F.spark_partition_id()).distinct().count()
    assert spread > 1
