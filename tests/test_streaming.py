import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shop_helpers import assert_same_rows, check_against_sql, duck, rows_of_spark, rows_of_sql
from tendero.streaming import jobs as J

CASES = [
    ("stream_orders_to_partitioned_table", J.run_stream_orders_to_partitioned_table, J.STREAM_ORDERS_TO_PARTITIONED_TABLE_SQL),
    ("stream_daily_order_counts", J.run_stream_daily_order_counts, J.STREAM_DAILY_ORDER_COUNTS_SQL),
    ("stream_hourly_payment_attempts", J.run_stream_hourly_payment_attempts, J.STREAM_HOURLY_PAYMENT_ATTEMPTS_SQL),
    ("stream_dedupe_orders", J.run_stream_dedupe_orders, J.STREAM_DEDUPE_ORDERS_SQL),
    ("stream_order_sessions", J.run_stream_order_sessions, J.STREAM_ORDER_SESSIONS_SQL),
    ("stream_join_orders_payments", J.run_stream_join_orders_payments, J.STREAM_JOIN_ORDERS_PAYMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    check_against_sql(job(spark, folder), folder, sql)


def _split(src: str, parts: int) -> list[str]:
    """Cut one extract into ``parts`` files in arrival order, as a stream would deliver it."""
    table = pq.read_table(src)
    out = tempfile.mkdtemp(prefix="tendero-arrivals-")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_late_rows_and_restarts_change_nothing(spark, small):
    """Extracts delivered as several files, with a stop in between, give the tables of one delivery."""
    base = tempfile.mkdtemp(prefix="tendero-stream-")
    sources = {}
    for name in ("purchase_order", "order_payment"):
        sources[name] = tempfile.mkdtemp(prefix="tendero-source-")
    orders, payments = sources.values()
    arriving = {name: _split(f"{small}/{name}.parquet", 5) for name in sources}
    read = lambda name, schema: J.read_batches(spark, f"{base}/{name}", schema)
    for half in (0, 1):
        for name, files in arriving.items():
            for f in files[half::2]:
                os.link(f, os.path.join(sources[name], os.path.basename(f)))
        for job, args in [
            (J.orders_to_partitioned_table, [orders]),
            (J.daily_order_counts, [orders]),
            (J.dedupe_orders, [orders]),
            (J.hourly_payment_attempts, [payments]),
            (J.join_orders_payments, [orders, payments]),
        ]:
            name = job.__name__
            job(spark, *args, f"{base}/{name}", f"{base}/ck-{name}", max_files=8).awaitTermination()
    con = duck(small)
    same = lambda df, sql: assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql))
    same(read("orders_to_partitioned_table", J.MONTHLY_ORDERS_SCHEMA).drop("batch"), J.STREAM_ORDERS_TO_PARTITIONED_TABLE_SQL)
    same(read("dedupe_orders", J.ORDERS.read_schema).drop("month", "batch"), J.STREAM_DEDUPE_ORDERS_SQL)
    same(read("join_orders_payments", J.PAIRS_SCHEMA).drop("day", "month", "batch"), J.STREAM_JOIN_ORDERS_PAYMENTS_SQL)
    counts = J.close_windows(spark, f"{base}/daily_order_counts", J.ORDER_DAYS_SCHEMA, J.DAILY_COUNTS_SCHEMA, J.count_orders)
    same(counts, J.STREAM_DAILY_ORDER_COUNTS_SQL)
    hours = J.close_windows(spark, f"{base}/hourly_payment_attempts", J.PAYMENT_DAYS_SCHEMA, J.HOURLY_SCHEMA, J.count_attempts)
    same(hours.drop("day"), J.STREAM_HOURLY_PAYMENT_ATTEMPTS_SQL)


def _deliver(spark, source: str, name: str, rows: list[tuple]) -> None:
    """One made-up delivery of (order_id, time) rows."""
    made = [(i, 1, dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc), "PAID", None) for i, at in rows]
    pq.write_table(spark.createDataFrame(made, J.ORDERS.read_schema).toArrow(), f"{source}/{name}.parquet")


def test_days_are_published_when_complete_and_again_for_late_rows(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    table = f"{tmp_path}/daily"

    def published():
        J.daily_order_counts(spark, str(source), table, f"{tmp_path}/ck").awaitTermination()
        return {str(r.day): r.orders for r in J.latest_published(spark, table, J.DAILY_COUNTS_SCHEMA).collect()}

    _deliver(spark, source, "a", [(1, "2024-03-01T10:00"), (2, "2024-03-01T11:00"), (3, "2024-03-07T10:00")])
    assert published() == {}
    _deliver(spark, source, "b", [(4, "2024-03-09T10:00")])
    assert published() == {"2024-03-01": 2}
    _deliver(spark, source, "c", [(5, "2024-03-01T12:00"), (1, "2024-03-01T10:00")])
    assert published() == {"2024-03-01": 3}


def test_files_with_other_columns_are_rejected(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    _deliver(spark, source, "good", [(1, "2024-03-01T10:00")])
    _deliver(spark, source, "bad", [(2, "2024-03-01T10:00")])
    pq.write_table(pq.read_table(f"{source}/bad.parquet").drop(["status"]), f"{source}/bad.parquet")
    table = f"{tmp_path}/monthly"
    J.orders_to_partitioned_table(spark, str(source), table, f"{tmp_path}/ck").awaitTermination()
    assert [r.order_id for r in J.read_batches(spark, table, J.MONTHLY_ORDERS_SCHEMA).collect()] == [1]
    assert [r.file[-11:] for r in spark.read.parquet(f"{table}_rejected").collect()] == ["bad.parquet"]


def test_a_failing_read_is_not_an_empty_table(spark, tmp_path):
    (tmp_path / "month=2024-01").mkdir()
    (tmp_path / "month=2024-01" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        J.read_batches(spark, str(tmp_path), J.DAILY_COUNTS_SCHEMA).collect()


def test_sessions_split_a_busy_customer_across_chunks(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # One customer orders every 20 minutes for a day (one session across many chunks),
    # then once more 31 minutes after the last order (a new session).
    rows = [(i, 1, base + dt.timedelta(minutes=20 * i)) for i in range(72)]
    rows.append((1000, 1, rows[-1][2] + dt.timedelta(minutes=31)))
    rows.append((1001, 2, base))
    t = spark.createDataFrame(rows, "order_id long, customer_id long, order_date timestamp")
    got = sorted((r.customer_id, r.orders) for r in J.sessions(t).collect())
    assert got == [(1, 1), (1, 72), (2, 1)]
