import datetime as dt
import random
import re

from shop_helpers import assert_same_rows
from tendero.plans import revenue
from tendero.plans.revenue import add_revenue_batch
from tendero.session import work_dir

RANKS = ["CREATED", "PAID", "SHIPPED", "COMPLETED", "CANCELLED"]
CITIES, CATEGORIES = {1: "Lima", 2: None, 3: "Cusco"}, {1: "Toys", 2: "Books"}


def plain_revenue(orders, lines):
    """The groups counted one line at a time."""
    state, sums = {}, {}
    for order_id, customer, date, status, total in orders:
        if status in RANKS:
            found = (RANKS.index(status), total, -customer, date)
            state[order_id] = max(state.get(order_id, found), found)
    for _, order_id, product, quantity, price in set(lines):
        if order_id in state:
            rank, _, customer, date = state[order_id]
            group = (f"{date:%Y-%m}", RANKS[rank], CITIES.get(-customer), CATEGORIES.get(product))
            count, revenue = sums.get(group, (0, None))
            if quantity is not None and price is not None:
                revenue = (revenue or 0) + quantity * price
            sums[group] = (count + 1, revenue)
    return [(*g, f"{n}", None if r is None else f"{r}") for g, (n, r) in sums.items()]


def as_text(rows):
    return [(*r[:4], str(r.lines), None if r.revenue is None else str(int(r.revenue))) for r in rows.collect()]


def test_every_batch_leaves_the_sums_of_all_rows_so_far(spark):
    """Made-up orders that change status, month and customer; lines before their order; unknown ids; repeats."""
    rng = random.Random(5)
    day = lambda: dt.datetime(2024, rng.randint(1, 3), 5, tzinfo=dt.timezone.utc)
    orders = [(rng.randint(1, 12), rng.randint(1, 4), day(), rng.choice([*RANKS, "LOST", None]), rng.randint(1, 3)) for _ in range(40)]
    lines = [(i, rng.randint(1, 14), rng.randint(1, 3), rng.choice([None, 0, 2]), rng.choice([None, 3, 5])) for i in range(60)]
    shopper = spark.createDataFrame(list(CITIES.items()) * 2, "customer_id long, city string")
    catalog = spark.createDataFrame(list(CATEGORIES.items()), "product_id long, category string")
    order_rows = lambda rows: spark.createDataFrame(rows, "order_id long, customer_id long, order_date timestamp, status string, total_amount int")
    line_rows = lambda rows: spark.createDataFrame(rows, "order_item_id long, order_id long, product_id long, quantity int, unit_price int")
    batches = [(orders[:20], lines[:15]), ([], lines[10:40]), (orders[15:], []), (orders[:20], lines[:15]), ([], []), (orders[:3], lines[40:] * 2)]
    root = work_dir(spark, "revenue_test")
    seen_orders, seen_lines = [], []
    for number, (some_orders, some_lines) in enumerate(batches):
        seen_orders, seen_lines = seen_orders + some_orders, seen_lines + some_lines
        for _ in range(1 + number % 2):  # Every other batch is run twice, as after a stop.
            got = add_revenue_batch(order_rows(some_orders), line_rows(some_lines), shopper, catalog, root, number, orders_per_block=4)
        assert_same_rows(as_text(got), plain_revenue(seen_orders, seen_lines))
    written = spark.read.parquet(f"{root}/revenue").groupBy("batch").count().collect()
    assert {r.batch for r in written}.isdisjoint({3, 4}), "batches without news change no group"
