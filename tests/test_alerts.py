import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from shop_helpers import assert_same_rows, check_against_sql, duck, rows_of_spark, rows_of_sql
from tendero.streaming.alerts import ALERTS_SCHEMA, STREAM_UNSHIPPED_ORDERS_SQL, add_changes, run_stream_unshipped_orders, standing_alerts, unshipped_orders
from tendero.streaming.batches import read_batches


def test_equals_sql(spark, folder):
    check_against_sql(run_stream_unshipped_orders(spark, folder), folder, STREAM_UNSHIPPED_ORDERS_SQL)


def test_shuffled_arrival_and_restarts(spark, small):
    """Changes delivered out of order in several runs end in the same alerts, some of which were withdrawn."""
    base = tempfile.mkdtemp(prefix="tendero-alerts-")
    source = f"{base}/source"
    os.mkdir(source)
    rows = pq.read_table(f"{small}/order_status_change.parquet")
    places = list(range(rows.num_rows))
    # The first delivery is a recent one, so that most others are late.
    random.Random(4).shuffle(places)
    for i in range(4):
        pq.write_table(rows.take(places[i::4]), f"{source}/part-{i}.parquet")
        unshipped_orders(spark, source, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
        if i == 0:
            assert standing_alerts(spark, f"{base}/alerts").count() > 0
    assert_same_rows(rows_of_spark(standing_alerts(spark, f"{base}/alerts")), rows_of_sql(duck(small), STREAM_UNSHIPPED_ORDERS_SQL))
    assert read_batches(spark, f"{base}/alerts", ALERTS_SCHEMA).where("not raised").count() > 0


def test_alerts_of_orders_that_a_batch_does_not_touch(spark, tmp_path):
    """Each order has a block of its own, so that only the passing of its due time leads to it."""
    table = f"{tmp_path}/alerts"
    day = lambda n, micros=0: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n, microseconds=micros)

    def standing(number, *changes):
        rows = spark.createDataFrame([(i, *c) for i, c in enumerate(changes)], "change_id long, order_id long, status string, changed_at timestamp")
        add_changes(rows, table, number, orders_per_block=1)
        return {r.order_id for r in standing_alerts(spark, table).collect()}

    assert standing(0, (1, "PAID", day(0)), (5, "CREATED", day(3))) == set()
    assert standing(1, (2, "PAID", day(3, 1))) == {1}
    assert standing(1, (2, "PAID", day(3, 1))) == {1}
    assert standing(2, (1, "SHIPPED", day(3)), (3, "CREATED", day(5))) == set()
    assert standing(3, (3, "CREATED", day(20))) == {2}
    assert standing(4, (2, "SHIPPED", day(6, 2))) == {2}
    log = [(r.batch, r.order_id, r.raised) for r in read_batches(spark, table, ALERTS_SCHEMA).orderBy("batch").collect()]
    assert log == [(1, 1, True), (2, 1, False), (3, 2, True), (4, 2, True)]
