"""Alerts for paid orders that have not moved on in time, kept right as late changes arrive.

An alert is raised as soon as the stream's clock, the latest change seen of any order, passes the order's due
time, so it does not wait for another change of that order. A change that arrives late, however late, can withdraw
an alert or give it other times.

Each batch keeps, per order, when it was first paid, moved on and shipped, in blocks of neighbouring order ids. A small
table says on which days the orders of a block were paid. So a batch judges only the blocks that it touches or in which
an order has just become due.

Alerts are written as a log, one folder per batch, which a repeated batch replaces. The latest entry of
an order says how it stands.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tendero.functions.periods import utc_day
from tendero.session import keep_tasks_small, work_dir
from tendero.sources.tables import STATUS_CHANGE, read_or_empty, stored_bytes
from tendero.streaming.batches import read_batches, write_batch
from tendero.streaming.jobs import read_stream, start_batches

SHIP_WITHIN = timedelta(hours=72)
MOVED_ON = ("SHIPPED", "COMPLETED", "CANCELLED")
# Order ids in one block. Recent orders share a few blocks, as ids are given out in turn.
ORDERS_PER_BLOCK = 1_000_000

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("due_at", T.TimestampType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("raised", T.BooleanType()),
        T.StructField("version", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
# The earliest time at which an order was paid, moved on and shipped, as far as one batch says.
_TIMES = ("paid", "moved", "shipped")
_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        *(T.StructField(c, T.TimestampType()) for c in _TIMES),
        T.StructField("block", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
# Days on which orders of a block were paid, with the latest change of those orders.
_DAYS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("block", T.LongType()), T.StructField("last", T.TimestampType())]
)


def _store_times(changes: DataFrame, table: str, number: int, orders_per_block: int) -> None:
    """Store the earliest times of each order in a batch, and the days on which its blocks' orders were paid."""
    earliest = lambda *statuses: F.min(F.when(F.col("status").isin(*statuses), F.col("changed_at")))
    times = changes.groupBy("order_id").agg(
        earliest("PAID").alias("paid"),
        earliest(*MOVED_ON).alias("moved"),
        earliest("SHIPPED").alias("shipped"),
        F.max("changed_at").alias("last"),
    )
    block = F.coalesce(F.floor(F.col("order_id") / orders_per_block), F.lit(0)).alias("block")
    (
        times.select("*", block, F.lit(number).cast("long").alias("batch"))
        .hint("rebalance", "block")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("block", "batch")
        .parquet(f"{table}_orders")
    )
    last = T.StructType([*_TIMES_SCHEMA.fields, T.StructField("last", T.TimestampType())])
    stored = read_or_empty(changes.sparkSession, f"{table}_orders", last).where(F.col("batch") == number)
    write_batch(stored.groupBy(utc_day("paid").alias("day"), "block").agg(F.max("last").alias("last")), f"{table}_days", number)


def _overdue(paid: Column, moved: Column, clock: Column, limit: Column) -> Column:
    due = paid + limit
    return F.coalesce((due < clock) & (moved.isNull() | (moved > due)), F.lit(False))


def add_changes(changes: DataFrame, table: str, number: int, limit: timedelta = SHIP_WITHIN, orders_per_block: int = ORDERS_PER_BLOCK) -> None:
    """Log how the alerts differ after batch ``number`` from how they stood before it."""
    spark = changes.sparkSession
    _store_times(changes, table, number, orders_per_block)

    days = read_batches(spark, f"{table}_days", _DAYS_SCHEMA).where(F.col("batch") <= number)
    earlier = F.col("batch") < number
    clocks = days.agg(F.max(F.when(earlier, F.col("last"))).alias("before"), F.max("last").alias("now"))
    span = F.lit(limit)
    # Orders that were paid on these days may have become due since the last batch.
    became_due = F.col("day").between(utc_day(F.col("before") - span), utc_day(F.col("now") - span))
    blocks = [r.block for r in days.join(F.broadcast(clocks)).where(~earlier | became_due).select("block").distinct().collect()]

    stored = read_or_empty(spark, f"{table}_orders", _TIMES_SCHEMA).where((F.col("batch") <= number) & F.col("block").isin(blocks))
    was = [F.min(F.when(earlier, F.col(c))).alias(f"was_{c}") for c in _TIMES]
    orders = stored.groupBy("order_id").agg(*(F.min(c).alias(c) for c in _TIMES), *was).join(F.broadcast(clocks))
    said = F.when(_overdue(F.col("was_paid"), F.col("was_moved"), F.col("before"), span), F.struct(F.col("was_paid").alias("paid"), F.col("was_shipped").alias("shipped")))
    say = F.when(_overdue(F.col("paid"), F.col("moved"), F.col("now"), span), F.struct("paid", "shipped"))
    paid_at = F.coalesce(F.col("say.paid"), F.col("said.paid"))
    alerts = orders.select("order_id", "shipped", said.alias("said"), say.alias("say")).where(~F.col("said").eqNullSafe(F.col("say")))
    log = alerts.select(
        "order_id",
        paid_at.alias("paid_at"),
        (paid_at + span).alias("due_at"),
        F.col("shipped").alias("shipped_at"),
        F.col("say").isNotNull().alias("raised"),
        F.lit(number).cast("long").alias("version"),
        utc_day(paid_at).alias("day"),
    )
    write_batch(log, table, number)


def unshipped_orders(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    limit: timedelta = SHIP_WITHIN,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Log to ``table`` when a paid order becomes overdue, and when a late change disproves or moves that.

    What the stream remembers of the orders lies beside it, in ``<table>_orders`` and ``<table>_days``.
    """
    changes = read_stream(spark, source, STATUS_CHANGE, max_files)
    return start_batches(changes, checkpoint, available_now, lambda batch, n: add_changes(batch, table, n, limit))


def standing_alerts(spark: SparkSession, table: str) -> DataFrame:
    """(order_id, paid_at, due_at, shipped_at) of the orders whose alert stands."""
    log = read_batches(spark, table, ALERTS_SCHEMA)
    said = F.struct("raised", "paid_at", "due_at", "shipped_at")
    last = log.groupBy("order_id").agg(F.max_by(said, "version").alias("said"))
    return last.where("said.raised").select("order_id", "said.paid_at", "said.due_at", "said.shipped_at")


def run_stream_unshipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    keep_tasks_small(spark, stored_bytes(spark, folder))
    base = work_dir(spark, "stream_unshipped")
    # Streams read folders or patterns, but no single file.
    source = f"{folder}/order_status_change.parque[t]"
    unshipped_orders(spark, source, f"{base}/table", f"{base}/_checkpoint").awaitTermination()
    return standing_alerts(spark, f"{base}/table")


STREAM_UNSHIPPED_ORDERS_SQL = """
WITH times AS (
  SELECT order_id,
         min(changed_at) FILTER (status = 'PAID') AS paid_at,
         min(changed_at) FILTER (status IN ('SHIPPED', 'COMPLETED', 'CANCELLED')) AS moved_at,
         min(changed_at) FILTER (status = 'SHIPPED') AS shipped_at
  FROM order_status_change GROUP BY order_id),
due AS (SELECT *, paid_at + INTERVAL 72 HOUR AS due_at FROM times)
SELECT order_id, paid_at, due_at, shipped_at FROM due
WHERE (moved_at IS NULL OR moved_at > due_at) AND due_at < (SELECT max(changed_at) FROM order_status_change)
"""
