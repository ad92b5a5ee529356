"""How orders move from creation to completion, from the times of their status changes.

An order is created at the earliest time of its rows, and reaches each later status at the
earliest change to exactly that status. Repeated rows therefore change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.periods import utc_day, utc_month
from tendero.sources.tables import ORDER_STATUSES, Extracts

FIRST, *LATER = ORDER_STATUSES
FUNNEL = ("CREATED", "PAID", "SHIPPED", "COMPLETED")
OPEN = ("CREATED", "PAID", "SHIPPED")
PERCENTILE_ACCURACY = 10_000


def status_times(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per order: when it reached each status, null where it did not."""
    created = orders.groupBy("order_id").agg(F.min("order_date").alias(FIRST))
    reached = changes.groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col("changed_at"))).alias(s) for s in LATER]
    )
    return created.join(reached, "order_id", "left")


def _hours(start: str, end: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def order_funnel_durations(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month of creation and step: orders that entered and passed it, and the mean hours between."""
    times = status_times(orders, changes)
    steps = [
        F.struct(F.lit(a).alias("from_status"), F.lit(b).alias("to_status"), F.col(a).alias("start"), F.col(b).alias("end"))
        for a, b in zip(FUNNEL, FUNNEL[1:])
    ]
    entered = times.select(utc_month(FIRST).alias("month"), F.inline(F.array(*steps))).where("start is not null")
    return entered.groupBy("month", "from_status", "to_status").agg(
        F.count("*").alias("entered"), F.count("end").alias("passed"), F.avg(_hours("start", "end")).alias("mean_hours")
    )


ORDER_FUNNEL_DURATIONS_SQL = """
WITH c AS (SELECT order_id, min(order_date) AS created FROM purchase_order GROUP BY 1),
s AS (SELECT order_id, min(changed_at) FILTER (status = 'PAID') AS paid, min(changed_at) FILTER (status = 'SHIPPED') AS shipped,
             min(changed_at) FILTER (status = 'COMPLETED') AS completed FROM order_status_change GROUP BY 1),
t AS (SELECT strftime(created AT TIME ZONE 'UTC', '%Y-%m') AS month, created, paid, shipped, completed FROM c LEFT JOIN s USING (order_id)),
e AS (SELECT month, 'CREATED' AS from_status, 'PAID' AS to_status, created AS a, paid AS b FROM t
      UNION ALL SELECT month, 'PAID', 'SHIPPED', paid, shipped FROM t
      UNION ALL SELECT month, 'SHIPPED', 'COMPLETED', shipped, completed FROM t)
SELECT month, from_status, to_status, count(*)::BIGINT AS entered, count(b)::BIGINT AS passed,
       avg((epoch_us(b) - epoch_us(a)) / 3.6e9) AS mean_hours
FROM e WHERE a IS NOT NULL GROUP BY 1, 2, 3
"""


def order_backlog_by_day(orders: DataFrame, changes: DataFrame, last_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Orders that stand open in each status at the end of every UTC day.

    An order stands at the highest status it has reached, so it is in a status from
    reaching it until it reaches any higher one. Only the daily comings and goings are summed
    up over the calendar.
    """
    times = status_times(orders, changes)
    # A change reported from before the order's start counts from the start on.
    times = times.select(FIRST, *[F.when(F.col(s).isNotNull(), F.greatest(s, FIRST)).alias(s) for s in LATER])
    stays = []
    for i, status in enumerate(OPEN):
        higher = ORDER_STATUSES[i + 1 :]
        left = F.least(*higher) if len(higher) > 1 else F.col(higher[0])
        stays.append(F.struct(F.lit(status).alias("status"), F.col(status).alias("start"), left.alias("end")))
    stays = times.select(F.inline(F.array(*stays))).where("start is not null and (end is null or start < end)")
    moves = stays.select(
        "status",
        F.inline(
            F.array(
                F.struct(utc_day("start").alias("day"), F.lit(1).alias("change")),
                F.struct(utc_day("end").alias("day"), F.lit(-1).alias("change")),
            )
        ),
    )
    daily = moves.where("day is not null").groupBy("status", "day").agg(F.sum("change").alias("change"))
    # From here on there is one row per status and calendar day.
    calendar = orders.agg(utc_day(F.min("order_date")).alias("first")).where(F.col("first") <= F.lit(last_day)).select(
        F.explode(F.sequence("first", F.lit(last_day))).alias("day")
    )
    every_day = calendar.select("day", F.explode(F.array(*map(F.lit, OPEN))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day")
    return (
        every_day.join(daily, ["status", "day"], "left")
        .select("day", "status", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("orders"))
        .where("orders > 0")
    )


ORDER_BACKLOG_BY_DAY_SQL = """
WITH c AS (SELECT order_id, min(order_date) AS created FROM purchase_order GROUP BY 1),
e AS (SELECT order_id, created AS at, 0 AS rank FROM c
      UNION ALL SELECT order_id, changed_at, list_position(['PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED'], status)
      FROM order_status_change WHERE status IN ('PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')),
d AS (SELECT unnest(generate_series((SELECT min(created AT TIME ZONE 'UTC')::DATE FROM c), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day),
r AS (SELECT d.day, c.order_id, max(e.rank) AS rank
      FROM d JOIN c ON (c.created AT TIME ZONE 'UTC')::DATE <= d.day
      JOIN e ON e.order_id = c.order_id AND (e.at AT TIME ZONE 'UTC')::DATE <= d.day GROUP BY 1, 2)
SELECT day, (['CREATED', 'PAID', 'SHIPPED'])[rank + 1] AS status, count(*)::BIGINT AS orders FROM r WHERE rank < 3 GROUP BY 1, 2
"""


def time_to_ship_by_city(orders: DataFrame, changes: DataFrame, shopper: DataFrame) -> DataFrame:
    """Typical (median) and slow (90th percentile) hours to shipping, per shopper city and month."""
    shipped = status_times(orders, changes).where("SHIPPED is not null")
    delays = shipped.select("order_id", utc_month(FIRST).alias("month"), _hours(FIRST, "SHIPPED").alias("hours"))
    buyers = orders.select("order_id", "customer_id").distinct()
    cities = shopper.select("customer_id", "city").distinct()
    return (
        delays.join(buyers, "order_id")
        .join(cities, "customer_id", "left")
        .groupBy("city", "month")
        .agg(
            F.count("*").alias("shipped"),
            F.percentile_approx("hours", 0.5, PERCENTILE_ACCURACY).alias("p50_hours"),
            F.percentile_approx("hours", 0.9, PERCENTILE_ACCURACY).alias("p90_hours"),
        )
    )


# --- runners over an extract folder ---------------------------------------

def run_order_funnel_durations(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return order_funnel_durations(x.purchase_order, x.order_status_change)


def run_order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return order_backlog_by_day(x.purchase_order, x.order_status_change)


def run_time_to_ship_by_city(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return time_to_ship_by_city(x.purchase_order, x.order_status_change, x.shopper)
