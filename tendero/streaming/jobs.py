"""Streaming jobs over arriving order and payment rows.

Sources are Parquet files arriving in a folder, read with the declared schema. Every job
keeps its progress in a checkpoint folder and writes each batch to folders of its own, which
a repeated batch replaces. A job stopped at any point and restarted gives the same final
table with no row lost or doubled.

What a job must remember of earlier rows it reads back from its own tables, by day. Rows
therefore count however late they arrive, and no state is kept for days that are over.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tendero.functions.periods import utc_day, utc_hour_start, utc_month
from tendero.session import checkpoint_root, ensure_settings, work_dir
from tendero.sources.tables import ORDERS, PAYMENT, TableSpec
from tendero.streaming.batches import (
    add_unseen,
    days_of,
    latest_published,
    on_days,
    publish_complete_days,
    read_batches,
    write_batch,
)

# A day's figures are published once rows this many days younger have arrived.
SETTLE_DAYS = 7


def read_stream(spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None) -> DataFrame:
    """Arriving Parquet files that ``path`` (a folder or a pattern) names, read with the declared schema only."""
    reader = spark.readStream.schema(spec.read_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def start_batches(rows: DataFrame, checkpoint: str, available_now: bool, each_batch) -> StreamingQuery:
    """Start a stream that hands every batch and its number to ``each_batch``."""
    ensure_settings(rows.sparkSession)
    checkpoint_root(rows.sparkSession)
    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


# --- ingestion into a month-partitioned table -------------------------------

MONTHLY_ORDERS_SCHEMA = T.StructType([*ORDERS.read_schema.fields, T.StructField("month", T.StringType())])


def _files_with_other_columns(spark: SparkSession, files: list[str], schema: T.StructType) -> list[str]:
    """The files whose own columns or types are not the declared ones. Only their footers are read."""
    declared = {f.name: f.dataType for f in schema.fields}
    return [f for f in files if {c.name: c.dataType for c in spark.read.parquet(f).schema.fields} != declared]


def orders_to_partitioned_table(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Append every arriving order row once to a table with one folder per UTC month.

    Files that do not match the declared schema are left out and listed under ``<table>_rejected``.
    """
    rows = read_stream(spark, source, ORDERS, max_files).select(
        "*", utc_month("order_date").alias("month"), F.col("_metadata.file_path").alias("file")
    )

    def ingest(batch: DataFrame, number: int) -> None:
        files = [r.file for r in batch.select("file").distinct().collect()]
        rejected = _files_with_other_columns(batch.sparkSession, files, ORDERS.read_schema)
        if rejected:
            listed = batch.where(F.col("file").isin(rejected)).select("file", "month").distinct()
            write_batch(listed, f"{table}_rejected", number)
        write_batch(batch.where(~F.col("file").isin(rejected)).drop("file"), table, number)

    return start_batches(rows, checkpoint, available_now, ingest)


# --- counts per day and per hour --------------------------------------------

ORDER_DAYS_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("day", T.DateType())])
DAILY_COUNTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("orders", T.LongType())])


def count_orders(seen: DataFrame) -> DataFrame:
    """Orders per day, from distinct (order_id, day) rows."""
    return seen.groupBy("day").agg(F.count("*").alias("orders"))


def daily_order_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Publish the distinct orders of each UTC day to ``table`` once the day is complete.

    The (order, day) pairs seen so far lie in ``<table>_seen``. A row that arrives after its day was
    published counts too, and the day is published again.
    """
    rows = read_stream(spark, source, ORDERS, max_files).select("order_id", utc_day("order_date").alias("day"))

    def count(batch: DataFrame, number: int) -> None:
        add_unseen(batch, f"{table}_seen", ORDER_DAYS_SCHEMA, number)
        seen = read_batches(batch.sparkSession, f"{table}_seen", ORDER_DAYS_SCHEMA).where(F.col("batch") <= number)
        publish_complete_days(seen, table, DAILY_COUNTS_SCHEMA, number, SETTLE_DAYS, count_orders)

    return start_batches(rows, checkpoint, available_now, count)


PAYMENT_DAYS_SCHEMA = T.StructType([*PAYMENT.read_schema.fields, T.StructField("day", T.DateType())])
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("approved", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def count_attempts(seen: DataFrame) -> DataFrame:
    """Attempts and approvals per UTC hour and payment method, from distinct payment rows."""
    return seen.groupBy("day", utc_hour_start("payment_date").alias("window_start"), "payment_method").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("payment_status") == "APPROVED").alias("approved")
    )


def hourly_payment_attempts(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Publish attempts and approvals per hour and method to ``table``, a complete day at a time."""
    rows = read_stream(spark, source, PAYMENT, max_files).withColumn("day", utc_day("payment_date"))

    def count(batch: DataFrame, number: int) -> None:
        add_unseen(batch, f"{table}_seen", PAYMENT_DAYS_SCHEMA, number)
        seen = read_batches(batch.sparkSession, f"{table}_seen", PAYMENT_DAYS_SCHEMA).where(F.col("batch") <= number)
        publish_complete_days(seen, table, HOURLY_SCHEMA, number, SETTLE_DAYS, count_attempts)

    return start_batches(rows, checkpoint, available_now, count)


def close_windows(spark: SparkSession, table: str, seen_schema: T.StructType, schema: T.StructType, count) -> DataFrame:
    """Publish the days still open, once everything has arrived, and return the whole table."""
    seen = read_batches(spark, f"{table}_seen", seen_schema)
    last = seen.agg(F.max("batch")).first()[0]
    if last is not None:
        publish_complete_days(seen, table, schema, last, None, count)
    return latest_published(spark, table, schema)


# --- dropping re-deliveries ------------------------------------------------

ORDER_ROWS_SCHEMA = T.StructType([*ORDERS.read_schema.fields, T.StructField("day", T.DateType())])


def dedupe_orders(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Pass each distinct order row once, however late it is delivered again.

    A day's earlier rows are read only when rows of that day arrive, so nothing is remembered for the others.
    """
    rows = read_stream(spark, source, ORDERS, max_files).withColumn("day", utc_day("order_date"))
    return start_batches(rows, checkpoint, available_now, lambda batch, n: add_unseen(batch, table, ORDER_ROWS_SCHEMA, n))


# --- buying sessions --------------------------------------------------------

TRIPLES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)


def order_triples(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Store each distinct (order, customer, time) once, for sessionising."""
    rows = (
        read_stream(spark, source, ORDERS, max_files)
        .where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", "order_date", utc_day("order_date").alias("day"))
    )
    return start_batches(rows, checkpoint, available_now, lambda batch, n: add_unseen(batch, table, TRIPLES_SCHEMA, n))


def sessions(triples: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Buying sessions: a customer's orders each at most ``gap`` after the previous one.

    Gaps and islands in two levels so that a customer with a huge share of
    the orders is split across tasks: sessions are first found inside each
    (customer, time chunk), then the few chunk-level sessions of a customer
    are merged where they lie within ``gap`` of each other. Late rows simply
    re-enter the computation from the stored triples.
    """
    gap = gap_seconds * 1_000_000
    t = triples.select("order_id", "customer_id", F.unix_micros("order_date").alias("us"))
    t = t.withColumn("chunk", F.floor(F.col("us") / F.lit(chunk_seconds * 1_000_000)))
    w1 = Window.partitionBy("customer_id", "chunk").orderBy("us")
    local = t.withColumn(
        "brk", F.when(F.col("us") - F.lag("us").over(w1) <= F.lit(gap), 0).otherwise(1)
    ).withColumn("lsid", F.sum("brk").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("customer_id", "chunk", "lsid").agg(F.min("us").alias("start"), F.max("us").alias("end"))
    w2 = Window.partitionBy("customer_id").orderBy("start", "chunk", "lsid")
    reach = F.max("end").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    merged = pieces.withColumn("brk2", F.when(F.col("start") - reach <= F.lit(gap), 0).otherwise(1)).withColumn(
        "sid", F.sum("brk2").over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    session_of_piece = merged.select("customer_id", "chunk", "lsid", "sid")
    per_session = merged.groupBy("customer_id", "sid").agg(F.min("start").alias("s"), F.max("end").alias("e"))
    counted = (
        local.join(session_of_piece, ["customer_id", "chunk", "lsid"])
        .groupBy("customer_id", "sid")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    return per_session.join(counted, ["customer_id", "sid"]).select(
        "customer_id",
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"),
        "orders",
    )


# --- orders joined with their payments ----------------------------------------

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("delay_seconds", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)
PAIRED_WITHIN_DAYS = 3


def pair_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each payment attempt with the rows of its order from at most three days before."""
    o, p = orders.alias("o"), payments.alias("p")
    delay = F.unix_micros("p.payment_date") - F.unix_micros("o.order_date")
    within = delay.between(0, PAIRED_WITHIN_DAYS * 86_400_000_000)
    return o.join(p, (F.col("o.order_id") == F.col("p.order_id")) & within).select(
        "o.order_id", "p.payment_id", "o.status", "p.payment_status", (delay / 1_000_000.0).alias("delay_seconds"), "p.day"
    )


def join_orders_payments(
    spark: SparkSession,
    orders_source: str,
    payments_source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Pair each payment attempt with its order rows when it falls within three days of the order.

    Both sources are read as one stream, so that a batch holds a part of each. New orders are joined with all
    payments so far of their day and the three days after it, and new payments with the
    earlier orders of their day and the three days before it. Only those days are read back.
    """
    orders = read_stream(spark, orders_source, ORDERS, max_files).withColumn("day", utc_day("order_date"))
    payments = read_stream(spark, payments_source, PAYMENT, max_files).withColumn("day", utc_day("payment_date"))
    either = orders.select(F.struct("*").alias("o")).unionByName(payments.select(F.struct("*").alias("p")), allowMissingColumns=True)

    def pair(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        add_unseen(batch.where("o is not null").select("o.*"), f"{table}_orders", ORDER_ROWS_SCHEMA, number)
        add_unseen(batch.where("p is not null").select("p.*"), f"{table}_payments", PAYMENT_DAYS_SCHEMA, number)
        all_orders = read_batches(session, f"{table}_orders", ORDER_ROWS_SCHEMA).where(F.col("batch") <= number)
        all_payments = read_batches(session, f"{table}_payments", PAYMENT_DAYS_SCHEMA).where(F.col("batch") <= number)
        new_orders, new_payments = (rows.where(F.col("batch") == number) for rows in (all_orders, all_payments))
        near = [timedelta(days=i) for i in range(PAIRED_WITHIN_DAYS + 1)]
        later = {day + i for day in days_of(new_orders) for i in near}
        before = {day - i for day in days_of(new_payments) for i in near}
        pairs = pair_payments(new_orders, on_days(all_payments, later)).unionByName(
            pair_payments(on_days(all_orders.where(F.col("batch") < number), before), new_payments)
        )
        write_batch(pairs, table, number)

    return start_batches(either, checkpoint, available_now, pair)


# --- runners over an extract folder ---------------------------------------
# Each runner streams the extract as it stands until no file is left, then
# returns the written table.

def _extract(folder: str, name: str) -> str:
    """A pattern for one extract, as streams read folders or patterns but no single file."""
    return f"{folder}/{name}.parque[t]"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/table", f"{base}/_checkpoint"


def run_stream_orders_to_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_orders_monthly")
    orders_to_partitioned_table(spark, _extract(folder, "purchase_order"), table, ckpt).awaitTermination()
    return read_batches(spark, table, MONTHLY_ORDERS_SCHEMA).drop("batch")


def run_stream_daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_daily_counts")
    daily_order_counts(spark, _extract(folder, "purchase_order"), table, ckpt).awaitTermination()
    return close_windows(spark, table, ORDER_DAYS_SCHEMA, DAILY_COUNTS_SCHEMA, count_orders)


def run_stream_hourly_payment_attempts(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_hourly_payments")
    hourly_payment_attempts(spark, _extract(folder, "order_payment"), table, ckpt).awaitTermination()
    return close_windows(spark, table, PAYMENT_DAYS_SCHEMA, HOURLY_SCHEMA, count_attempts).drop("day")


def run_stream_dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_dedupe")
    dedupe_orders(spark, _extract(folder, "purchase_order"), table, ckpt).awaitTermination()
    return read_batches(spark, table, ORDERS.read_schema).drop("month", "batch")


def run_stream_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_sessions")
    order_triples(spark, _extract(folder, "purchase_order"), table, ckpt).awaitTermination()
    return sessions(read_batches(spark, table, TRIPLES_SCHEMA))


def run_stream_join_orders_payments(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_join")
    join_orders_payments(
        spark, _extract(folder, "purchase_order"), _extract(folder, "order_payment"), table, ckpt
    ).awaitTermination()
    return read_batches(spark, table, PAIRS_SCHEMA).drop("day", "month", "batch")


# --- the final tables in SQL ----------------------------------------------

STREAM_ORDERS_TO_PARTITIONED_TABLE_SQL = """
SELECT *, strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS month FROM purchase_order
"""

STREAM_DAILY_ORDER_COUNTS_SQL = """
SELECT (order_date AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT order_id)::BIGINT AS orders
FROM purchase_order GROUP BY 1
"""

STREAM_HOURLY_PAYMENT_ATTEMPTS_SQL = """
SELECT date_trunc('hour', payment_date AT TIME ZONE 'UTC') AS window_start, payment_method,
       count(DISTINCT payment_id)::BIGINT AS attempts,
       count(DISTINCT CASE WHEN payment_status = 'APPROVED' THEN payment_id END)::BIGINT AS approved
FROM order_payment GROUP BY 1, 2
"""

STREAM_DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM purchase_order"

STREAM_ORDER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT order_id, customer_id, order_date FROM purchase_order WHERE customer_id IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(order_date) - lag(epoch_us(order_date)) OVER w <= 1800000000 THEN 0 ELSE 1 END AS brk
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY order_date, order_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(DISTINCT order_id)::BIGINT AS orders
FROM s GROUP BY customer_id, sid
"""

STREAM_JOIN_ORDERS_PAYMENTS_SQL = """
SELECT o.order_id, p.payment_id, o.status, p.payment_status,
       (epoch_us(p.payment_date) - epoch_us(o.order_date)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT * FROM purchase_order) o
JOIN (SELECT DISTINCT * FROM order_payment) p
  ON o.order_id = p.order_id AND p.payment_date >= o.order_date AND p.payment_date <= o.order_date + INTERVAL 3 DAY
"""
