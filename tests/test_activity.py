import datetime as dt

from shop_helpers import check_against_sql
from tendero.plans.activity import ACTIVE_CUSTOMERS_BY_DAY_SQL, active_customers_by_day, run_active_customers_by_day


def test_active_customers_equal_sql(spark, folder):
    check_against_sql(run_active_customers_by_day(spark, folder), folder, ACTIVE_CUSTOMERS_BY_DAY_SQL)


def test_periods_end_on_time_and_quiet_days_stay(spark):
    """Made-up orders: one customer returns on the last day of a period and one a day too late."""
    rows = [(1, 1), (1, 3), (2, 1), (2, 4), (None, 20), (1, 9)]
    orders = spark.createDataFrame([(c, dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc)) for c, d in rows * 2], "customer_id long, order_date timestamp")
    got = active_customers_by_day(orders, (2, 3)).orderBy("day").collect()
    assert [(r.day.day, r.active_2, r.active_3) for r in got] == [(1, 2, 2), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, 1, 2), (6, 0, 1), (7, 0, 0), (8, 0, 0), (9, 1, 1)]
    assert active_customers_by_day(orders.limit(0)).isEmpty()
