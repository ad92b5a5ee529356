"""How many customers are active, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.periods import utc_day
from tendero.sources.tables import Extracts

PERIODS = (7, 28, 365)


def active_customers_by_day(orders: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """For every day, how many different customers ordered in the last 7, 28 and 365 days, that day included.

    A customer becomes active on the day of an order and stops being so a period later, unless they order again before.
    So each order day is counted once where an active time begins and once where it ends, and the running sum over
    the days gives the number of active customers. No customer is copied to each day of a period.
    """
    days = orders.where("customer_id is not null and order_date is not null").select("customer_id", utc_day("order_date").alias("day")).distinct()
    visits = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.select("day", F.datediff("day", F.lag("day").over(visits)).alias("since"), F.datediff(F.lead("day").over(visits), "day").alias("until"))
    steps = [F.struct("day", *(F.when(F.col("since") <= n, 0).otherwise(1).alias(f"active_{n}") for n in periods))]
    for n in periods:
        ends = F.when(F.col("until") <= n, 0).otherwise(-1)
        steps.append(F.struct(F.date_add("day", n).alias("day"), *((ends if m == n else F.lit(0)).alias(f"active_{m}") for m in periods)))
    names = [f"active_{n}" for n in periods]
    changes = gaps.select(F.explode(F.array(*steps)).alias("s")).groupBy("s.day").agg(*(F.sum(f"s.{c}").alias(c) for c in names))
    # From here on there is one row per day of the calendar.
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "day", "left").select("day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names))


def run_active_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return active_customers_by_day(Extracts(spark, folder).purchase_order)


ACTIVE_CUSTOMERS_BY_DAY_SQL = """
WITH o AS (SELECT DISTINCT customer_id AS c, (order_date AT TIME ZONE 'UTC')::DATE AS d FROM purchase_order WHERE customer_id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(DISTINCT c) FILTER (day - d < 7) AS active_7, count(DISTINCT c) FILTER (day - d < 28) AS active_28,
       count(DISTINCT c) AS active_365
FROM days JOIN o ON d <= day AND day - d < 365 GROUP BY day
"""
