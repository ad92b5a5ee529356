import datetime as dt

import pytest

from shop_helpers import check_against_sql, duck
from tendero.plans import analytics, facts, fulfilment, layouts

CASES = [
    (fulfilment.run_order_funnel_durations, fulfilment.ORDER_FUNNEL_DURATIONS_SQL),
    (fulfilment.run_order_backlog_by_day, fulfilment.ORDER_BACKLOG_BY_DAY_SQL),
    (facts.run_build_sales_facts, facts.SALES_FACTS_SQL),
    (layouts.run_revenue_by_status_partitioned, analytics.REVENUE_BY_STATUS_DATED_LINES_SQL),
    (layouts.run_top_cities_from_stored_copies, analytics.TOP_CITIES_FOR_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    check_against_sql(job(spark, folder), folder, sql)


def test_backlog_of_one_order(spark):
    # Made-up order: paid on day 2, shipped at midnight of day 4, then reported as paid again.
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame([(1, at(1, 9))], "order_id long, order_date timestamp")
    changes = [(1, "PAID", at(2, 9)), (1, "SHIPPED", at(4)), (1, "PAID", at(5)), (1, "COMPLETED", at(6, 1)), (2, "PAID", at(1))]
    moved = spark.createDataFrame(changes, "order_id long, status string, changed_at timestamp")
    got = sorted((r.day.day, r.status, r.orders) for r in fulfilment.order_backlog_by_day(orders, moved, dt.date(2024, 1, 8)).collect())
    assert got == [(1, "CREATED", 1), (2, "PAID", 1), (3, "PAID", 1), (4, "SHIPPED", 1), (5, "SHIPPED", 1)]


def test_time_to_ship_percentiles(spark, folder):
    delays = {}
    rows = duck(folder).execute("""
        WITH o AS (SELECT order_id, min(order_date) AS placed FROM purchase_order GROUP BY 1),
        s AS (SELECT order_id, min(changed_at) AS shipped FROM order_status_change WHERE status = 'SHIPPED' GROUP BY 1),
        b AS (SELECT DISTINCT order_id, customer_id FROM purchase_order),
        c AS (SELECT DISTINCT customer_id, city FROM shopper)
        SELECT c.city, strftime(placed AT TIME ZONE 'UTC', '%Y-%m'), (epoch_us(shipped) - epoch_us(placed)) / 3.6e9
        FROM o JOIN s USING (order_id) JOIN b USING (order_id) LEFT JOIN c USING (customer_id)""").fetchall()
    for city, month, hours in rows:
        delays.setdefault((city, month), []).append(hours)
    got = {(r.city, r.month): r for r in fulfilment.run_time_to_ship_by_city(spark, folder).collect()}
    assert got.keys() == delays.keys()
    for key, values in delays.items():
        values.sort()
        r, n = got[key], len(values)
        assert r.shipped == n
        for p, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert any(abs(i - p * n) <= max(1, 0.01 * n) for i, x in enumerate(values, 1) if abs(x - v) < 1e-9)


def test_one_busy_day_spans_several_files(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("id as order_id", "if(id % 2 = 0, date'2024-06-03', null) as order_date")
    # So few rows would otherwise be put together again.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    layouts.write_range_partitioned(rows, str(tmp_path))
    spark.conf.set(setting, "true")
    for period in ("2024_06", "default"):
        assert len(list((tmp_path / f"period={period}").glob("*.parquet"))) > 1
