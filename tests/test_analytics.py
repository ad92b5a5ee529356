import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shop_helpers import check_against_sql
from tendero.plans import analytics as A

CASES = [
    ("customers_by_email", A.run_customers_by_email, A.CUSTOMERS_BY_EMAIL_SQL),
    ("orders_in_year", A.run_orders_in_year, A.ORDERS_IN_YEAR_SQL),
    ("orders_on_day", A.run_orders_on_day, A.ORDERS_ON_DAY_SQL),
    ("top_cities_for_category", A.run_top_cities_for_category, A.TOP_CITIES_FOR_CATEGORY_SQL),
    ("sales_by_city", A.run_sales_by_city, A.SALES_BY_CITY_SQL),
    ("top_products_by_name", A.run_top_products_by_name, A.TOP_PRODUCTS_BY_NAME_SQL),
    ("top_products_by_id", A.run_top_products_by_id, A.TOP_PRODUCTS_BY_ID_SQL),
    ("latest_orders_for_customer", A.run_latest_orders_for_customer, A.LATEST_ORDERS_FOR_CUSTOMER_SQL),
    ("latest_orders_per_customer", A.run_latest_orders_per_customer, A.LATEST_ORDERS_PER_CUSTOMER_SQL),
    ("search_products_by_name", A.run_search_products_by_name, A.SEARCH_PRODUCTS_BY_NAME_SQL),
    ("payments_by_order_status", A.run_payments_by_order_status, A.PAYMENTS_BY_ORDER_STATUS_SQL),
    ("revenue_by_status_in_month", A.run_revenue_by_status_in_month, A.REVENUE_BY_STATUS_IN_MONTH_SQL),
    ("revenue_by_status_dated_lines", A.run_revenue_by_status_dated_lines, A.REVENUE_BY_STATUS_DATED_LINES_SQL),
    ("top_products_in_month", A.run_top_products_in_month, A.TOP_PRODUCTS_IN_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    check_against_sql(job(spark, folder), folder, sql)


ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
])


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_year_edges_and_time_zones(spark):
    rows = [
        (1, 1, utc(2023, 1, 1), "PAID", Decimal("1.00")),
        (2, 1, utc(2023, 12, 31, 23, 59, 59, 999999), "PAID", Decimal("1.00")),
        (3, 1, utc(2024, 1, 1), "PAID", Decimal("1.00")),
        (4, 1, utc(2023, 11, 16, 3), "PAID", Decimal("1.00")),
        # a status update re-sent for order 4 counts once
        (4, 1, utc(2023, 11, 16, 3), "SHIPPED", Decimal("1.00")),
    ]
    o = spark.createDataFrame(rows, ORDER_SCHEMA)
    assert A.orders_in_year(o, 2023).first().n == 3
    assert A.orders_in_year(o, 2022).first().n == 0
    assert A.orders_on_day(o, "2023-11-16").first().n == 1
    assert A.orders_on_day(o, "2023-11-15", tz="America/Bogota").first().n == 1
    assert A.orders_on_day(o, "2023-11-15", tz="America/Bogota", form="extract").first().n == 1
    assert A.orders_on_day(o, "2023-11-16", tz="America/Bogota").first().n == 0


def test_pushed_range_filter(spark, small):
    plan = A.run_orders_in_year(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
