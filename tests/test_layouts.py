import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shop_helpers import assert_same_rows, check_against_sql, duck, rows_of_spark, rows_of_sql
from tendero.plans import analytics as A
from tendero.plans import layouts as L
from tendero.plans import search as S

CASES = [
    ("build_dated_orders", L.run_build_dated_orders, L.DATED_ORDERS_SQL),
    ("build_dated_order_lines", L.run_build_dated_order_lines, L.DATED_ORDER_LINES_SQL),
    ("write_orders_partitioned", L.run_write_orders_partitioned, L.WRITE_ORDERS_PARTITIONED_SQL),
    ("write_lines_partitioned", L.run_write_lines_partitioned, L.WRITE_LINES_PARTITIONED_SQL),
    ("read_orders_in_range", L.run_read_orders_in_range, L.READ_ORDERS_IN_RANGE_SQL),
    ("write_orders_sorted_by_date", L.run_write_orders_sorted_by_date, "SELECT DISTINCT * FROM purchase_order"),
    ("write_lines_sorted_by_product", L.run_write_lines_sorted_by_product, "SELECT DISTINCT * FROM order_line"),
    ("write_orders_by_customer_recent", L.run_write_orders_by_customer_recent, "SELECT DISTINCT * FROM purchase_order"),
    ("write_payments_by_status", L.run_write_payments_by_status, "SELECT DISTINCT * FROM order_payment"),
    ("write_lines_covering_product", L.run_write_lines_covering_product, L.WRITE_LINES_COVERING_PRODUCT_SQL),
    ("write_category_product_ids", L.run_write_category_product_ids, L.CATEGORY_PRODUCT_IDS_SQL),
    ("bucketed_order_payment_join", L.run_bucketed_order_payment_join, L.BUCKETED_ORDER_PAYMENT_JOIN_SQL),
    ("build_email_trigrams", S.run_build_email_trigrams, S.EMAIL_TRIGRAMS_SQL),
    ("build_product_name_trigrams", S.run_build_product_name_trigrams, S.PRODUCT_NAME_TRIGRAMS_SQL),
    ("trigram_search_emails", S.run_trigram_search_emails, A.CUSTOMERS_BY_EMAIL_SQL),
    ("trigram_search_products", S.run_trigram_search_products, A.SEARCH_PRODUCTS_BY_NAME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    check_against_sql(job(spark, folder), folder, sql)


def test_periods_for():
    d = dt.date
    assert L.periods_for(d(2024, 7, 15), d(2024, 8, 15), L.DEFAULT_RANGES) == ["2024_07", "default"]
    assert L.periods_for(d(2024, 6, 3), d(2024, 6, 20), L.DEFAULT_RANGES) == ["2024_06"]
    assert L.periods_for(d(2024, 5, 1), d(2024, 8, 1), L.DEFAULT_RANGES) == ["2024_05", "2024_06", "2024_07"]
    assert L.periods_for(d(2024, 4, 30), d(2024, 5, 2), L.DEFAULT_RANGES) == ["2024_05", "default"]
    assert L.periods_for(d(2023, 12, 5), d(2024, 2, 1), None) == ["2023_12", "2024_01"]


def test_period_edges(spark):
    rows = [(1, dt.date(2024, 4, 30)), (2, dt.date(2024, 5, 1)), (3, dt.date(2024, 8, 1)), (4, None)]
    df = spark.createDataFrame(rows, "id int, order_date date")
    got = {r.id: r.p for r in df.select("id", L.period_of(F.col("order_date"), L.DEFAULT_RANGES).alias("p")).collect()}
    assert got == {1: "default", 2: "2024_05", 3: "default", 4: "default"}
    monthly = {r.id: r.p for r in df.select("id", L.period_of(F.col("order_date"), None).alias("p")).collect()}
    assert monthly == {1: "2024_04", 2: "2024_05", 3: "2024_08", 4: "default"}


def test_bucketed_join_has_no_exchange(spark, small):
    df = L.run_bucketed_order_payment_join(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan


def test_clustered_files_cover_disjoint_ranges(spark, small):
    # Small inputs are coalesced into one file; keep the partitions apart to see the ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = L.run_write_orders_sorted_by_date(spark, small)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = (
        df.groupBy(F.input_file_name().alias("f"))
        .agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


def test_trigram_recheck_and_short_needles(spark):
    # Made-up shopper rows for the search test.
    shopper = spark.createDataFrame(
        [(1, "a", "abcxbcd", "x", dt.datetime(2020, 1, 1)), (2, "b", "zabcdz", "x", dt.datetime(2020, 1, 1)),
         (3, "c", None, "x", dt.datetime(2020, 1, 1)), (4, "d", "ab", "x", dt.datetime(2020, 1, 1)),
         (5, "e", "50%_off", "x", dt.datetime(2020, 1, 1))],
        "customer_id bigint, name string, email string, city string, created_at timestamp",
    )
    postings = S.email_trigrams(shopper)
    for needle in ["abcd", "ab", "", "b", "%_o", "_", "zz", "abcxbcd"]:
        got = sorted(S.search_emails(shopper, postings, needle).collect())
        want = sorted(A.customers_by_email(shopper, needle).collect())
        assert got == want, needle
    assert [r.email for r in S.search_emails(shopper, postings, "abcd").collect()] == ["zabcdz"]
