import datetime as dt

from shop_helpers import check_against_sql
from tendero.plans.history import AUDIT_STATUS_HISTORY_SQL, audit_status_history, run_audit_status_history


def test_status_problems_equal_sql(spark, folder):
    check_against_sql(run_audit_status_history(spark, folder), folder, AUDIT_STATUS_HISTORY_SQL)


def test_each_problem(spark):
    """Made-up histories, each with one fault or none."""
    hour = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)
    orders = [(1, hour(1), "SHIPPED"), (2, hour(9), "PAID"), (3, hour(1), "PAID"), (4, hour(1), "SHIPPED"), (5, hour(1), "SHIPPED")]
    orders += [(6, hour(1), "PAID"), (7, hour(1), "LOST"), (8, hour(1), "CREATED"), (8, hour(1), "PAID")]
    histories = {1: "PAID2 SHIPPED3", 2: "PAID2", 3: "PAID2 PAID3", 4: "SHIPPED3", 5: "PAID4 SHIPPED3", 6: "PAID2 paid3", 9: "PAID2"}
    changes = [(o, c[:-1], hour(int(c[-1]))) for o, cs in histories.items() for c in cs.split()]
    changes = [(i, *c) for i, c in enumerate(changes)]
    got = audit_status_history(
        spark.createDataFrame(orders * 2, "order_id long, order_date timestamp, status string"),
        spark.createDataFrame(changes * 2, "change_id long, order_id long, status string, changed_at timestamp"),
    )
    want = [(2, "before_order"), (3, "repeated"), (4, "skipped"), (5, "backwards"), (6, "bad_status"), (8, "state_differs"), (9, "unknown_order")]
    assert sorted(map(tuple, got.collect())) == want
