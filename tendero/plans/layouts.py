"""Table layouts that let scans skip data.

An index never changes a result; the Spark counterpart is a derived Parquet
table laid out so that filters skip files and row groups:

* range partitions: one folder per named date range plus ``default``, read
  back with partition pruning;
* clustered copies: rows range-partitioned and sorted on the look-up keys,
  so each file covers a narrow key range and its min/max statistics skip;
* narrow copies and subsets: only the columns or rows a query needs;
* bucketed copies: two tables hashed into the same buckets on the join key,
  joined without an exchange.

Every writer range-partitions on its keys plus a unique tail column, so a
single very frequent key can still span several files and tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.periods import month_days, month_label, utc_day
from tendero.plans.analytics import ORDER_COLUMNS, revenue_per_status, top_cities_from_copies
from tendero.session import ensure_settings, work_dir
from tendero.sources.tables import DATED_ORDER_ITEM, DATED_ORDERS, NARROW_MONEY, Extracts


@dataclass(frozen=True)
class DateRange:
    """A named half-open date range [start, end)."""

    name: str
    start: dt.date
    end: dt.date


DEFAULT_PERIOD = "default"

# The three months that get their own partition by default.
DEFAULT_RANGES = (
    DateRange("2024_05", dt.date(2024, 5, 1), dt.date(2024, 6, 1)),
    DateRange("2024_06", dt.date(2024, 6, 1), dt.date(2024, 7, 1)),
    DateRange("2024_07", dt.date(2024, 7, 1), dt.date(2024, 8, 1)),
)


# --- dated copies ----------------------------------------------------------

def dated_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with order_date as the UTC day (key: order_id, order_date)."""
    return with_order_day(orders.distinct())


def with_order_day(orders: DataFrame) -> DataFrame:
    """Order rows with order_date as the UTC day."""
    return orders.select("order_id", "customer_id", utc_day("order_date").alias("order_date"), "status", "total_amount")


def dated_order_key_violations(dated: DataFrame) -> DataFrame:
    """Rows of the dated orders that share (order_id, order_date) with another row."""
    shared = dated.groupBy("order_id", "order_date").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return dated.join(shared.select("order_id", "order_date"), ["order_id", "order_date"])


def _narrow_price(col: Column) -> Column:
    narrow = col.try_cast(NARROW_MONEY)
    return F.when(
        col.isNotNull() & narrow.isNull(), F.raise_error(F.lit("unit_price does not fit decimal(10,2)"))
    ).otherwise(narrow)


def dated_order_lines(order_line: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines with their order's UTC day; lines of unknown orders are dropped.

    The repeats are removed after the join, on the join's order_id
    partitioning, so the line table is shuffled once.
    """
    days = orders.select("order_id", utc_day("order_date").alias("order_date")).distinct()
    return (
        order_line.join(days, "order_id")
        .distinct()
        .select(
            "order_id",
            "product_id",
            "quantity",
            _narrow_price(F.col("unit_price")).alias("unit_price"),
            "order_date",
        )
    )


DATED_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT order_id, (order_date AT TIME ZONE 'UTC')::DATE AS order_date FROM purchase_order)
SELECT i.order_id, i.product_id, i.quantity, i.unit_price::DECIMAL(10,2) AS unit_price, d.order_date
FROM (SELECT DISTINCT * FROM order_line) i JOIN d ON i.order_id = d.order_id
"""

DATED_ORDERS_SQL = """
SELECT order_id, customer_id, (order_date AT TIME ZONE 'UTC')::DATE AS order_date, status, total_amount
FROM (SELECT DISTINCT * FROM purchase_order)
"""


# --- range partitions ------------------------------------------------------

def period_of(date_col: Column, ranges: tuple[DateRange, ...] | None) -> Column:
    """Name of the range holding each date; other and null dates go to ``default``.

    Without ranges, every calendar month is its own range named ``YYYY_MM``.
    """
    if ranges is None:
        return F.when(date_col.isNull(), F.lit(DEFAULT_PERIOD)).otherwise(month_label(date_col, "_"))
    expr = None
    for r in ranges:
        cond = (date_col >= F.lit(r.start)) & (date_col < F.lit(r.end))
        expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
    return expr.otherwise(F.lit(DEFAULT_PERIOD))


def write_range_partitioned(
    df: DataFrame, path: str, date_col: str = "order_date", ranges: tuple[DateRange, ...] | None = DEFAULT_RANGES
) -> None:
    """Write ``df`` with one folder per period; rewriting replaces only the periods written.

    Rows are range-partitioned on (period, date) before the write, so a large period is
    spread over several tasks and files, each covering a date slice. A hash of the row comes
    last in the range key, so one busy day, or all rows without a date, can be spread too.
    """
    ensure_settings(df.sparkSession)
    laid = df.withColumn("period", period_of(F.col(date_col), ranges))
    (
        laid.repartitionByRange("period", date_col, F.xxhash64(*df.columns))
        .sortWithinPartitions("period", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )


def _with_period(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("period", T.StringType())])


def periods_for(start: dt.date, end: dt.date, ranges: tuple[DateRange, ...] | None) -> list[str]:
    """Periods that can hold dates in [start, end).

    ``default`` is included whenever the declared ranges leave part of the
    request uncovered. With monthly ranges only null dates are in ``default``,
    and nulls never match a range, so it is not needed.
    """
    if start >= end:
        return []
    if ranges is None:
        names, cur = [], dt.date(start.year, start.month, 1)
        while cur < end:
            names.append(f"{cur.year:04d}_{cur.month:02d}")
            cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        return names
    hits = [r for r in ranges if r.start < end and start < r.end]
    covered_to = start
    for r in sorted(hits, key=lambda r: r.start):
        if r.start > covered_to:
            break
        covered_to = max(covered_to, r.end)
    names = [r.name for r in hits]
    if covered_to < end:
        names.append(DEFAULT_PERIOD)
    return names


def read_date_range(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    start: dt.date,
    end: dt.date,
    date_col: str = "order_date",
    ranges: tuple[DateRange, ...] | None = DEFAULT_RANGES,
) -> DataFrame:
    """Rows with ``start <= date < end`` read from only the periods that can hold them."""
    periods = periods_for(start, end, ranges)
    df = spark.read.schema(_with_period(schema)).parquet(path)
    return df.where(
        F.col("period").isin(*periods) & (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))
    )


# --- clustered copies ------------------------------------------------------

def write_clustered(df: DataFrame, path: str, order: list[Column], bloom_columns: tuple[str, ...] = ()) -> None:
    """Write distinct rows range-partitioned and sorted by ``order``.

    Files cover non-overlapping ranges of the sort keys. The distinct runs on
    the range partitioning itself, so the table is shuffled once.
    """
    ensure_settings(df.sparkSession)
    writer = df.repartitionByRange(*order).distinct().sortWithinPartitions(*order).write.mode("errorifexists")
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def write_orders_sorted_by_date(orders: DataFrame, path: str) -> None:
    write_clustered(orders.select(*ORDER_COLUMNS), path, [F.asc("order_date"), F.asc("order_id")])


def write_lines_sorted_by_product(order_line: DataFrame, path: str) -> None:
    write_clustered(order_line, path, [F.asc("product_id"), F.asc("order_item_id")], bloom_columns=("order_id",))


def write_orders_by_customer_recent(orders: DataFrame, path: str) -> None:
    write_clustered(
        orders.select(*ORDER_COLUMNS),
        path,
        [F.asc_nulls_last("customer_id"), F.desc("order_date"), F.asc("order_id"), F.asc_nulls_first("status")],
    )


def write_orders_by_date_and_customer(orders: DataFrame, path: str, files: int = 64) -> None:
    """Write one copy of orders of which both a date filter and a customer look-up read few files.

    Orders are cut into slices of time with equally many rows, and each slice into ranges of
    customers with equally many rows: about the square root of ``files`` of either. A day then lies in the
    files of one or two slices, and a customer in about one file of each slice. A customer with more
    orders than fit in a file takes several.
    """
    ensure_settings(orders.sparkSession)
    slices = max(1, round(files**0.5))
    ranges = max(1, round(files / slices))
    micros = F.unix_micros("order_date")
    inner = lambda parts: F.array(*[F.lit(i / parts) for i in range(1, parts)]).cast("array<double>")
    below = lambda bounds, value: F.size(F.filter(bounds, lambda bound: bound < value))

    times = orders.agg(F.percentile_approx(micros, inner(slices), 10_000)).first()[0] if slices > 1 else []
    slice_of = below(F.array(*map(F.lit, times or [])).cast("array<bigint>"), micros)
    rows = orders.distinct().withColumn("slice", slice_of)
    # One row per slice, so its size is bounded by the number of files.
    bounds = orders.select(slice_of.alias("slice"), "customer_id").groupBy("slice").agg(F.percentile_approx("customer_id", inner(ranges), 10_000).alias("bounds"))
    first = F.coalesce(below(F.col("bounds"), F.col("customer_id")), F.lit(0))
    # Bounds that are equal belong to one customer, whose orders are spread over their ranges.
    same = F.coalesce(F.size(F.filter("bounds", lambda bound: bound == F.col("customer_id"))), F.lit(0))
    spread = F.pmod(F.xxhash64("order_id"), F.greatest(same, F.lit(1)))
    (
        rows.join(F.broadcast(bounds), "slice")
        .withColumn("file", (F.col("slice") * ranges + first + spread).cast("int"))
        .repartitionById(slices * ranges, "file")
        .sortWithinPartitions("customer_id", "order_date")
        .select(*ORDER_COLUMNS)
        .write.mode("errorifexists")
        .parquet(path)
    )


def write_payments_by_status(payment: DataFrame, path: str) -> None:
    write_clustered(payment, path, [F.asc("payment_status"), F.asc("order_id"), F.asc("payment_id")])


def write_lines_covering_product(order_line: DataFrame, path: str) -> None:
    """Narrow copy for product-revenue queries: one row per distinct line, four columns."""
    ensure_settings(order_line.sparkSession)
    order = [F.asc("product_id"), F.asc("order_item_id")]
    (
        order_line.repartitionByRange(*order)
        .distinct()
        .sortWithinPartitions(*order)
        .select("product_id", "order_id", "quantity", "unit_price")
        .write.mode("errorifexists")
        .parquet(path)
    )


def category_product_ids(catalog: DataFrame, category: str = "Electrónica") -> DataFrame:
    return catalog.where(F.col("category") == F.lit(category)).select("product_id").distinct()


def write_category_product_ids(catalog: DataFrame, path: str, category: str = "Electrónica") -> None:
    """Materialise one category's product ids; rebuild after each catalog load."""
    category_product_ids(catalog, category).repartitionByRange("product_id").sortWithinPartitions(
        "product_id"
    ).write.mode("errorifexists").parquet(path)


CATEGORY_PRODUCT_IDS_SQL = "SELECT DISTINCT product_id FROM catalog_product WHERE category = 'Electrónica'"


# --- bucketed copies -------------------------------------------------------

# Rows that one task sorts and writes as a bucket.
BUCKET_ROWS = 500_000


def write_bucketed(df: DataFrame, table: str, key: str, n: int, path: str) -> None:
    """Save distinct rows as an external table hashed into ``n`` buckets on ``key``.

    Rows are hash-partitioned on ``key`` into ``n`` partitions first, so each
    task writes exactly one bucket file and the distinct runs on that same
    partitioning without a second shuffle.
    """
    ensure_settings(df.sparkSession)
    (
        df.repartition(n, key)
        .distinct()
        .write.mode("errorifexists")
        .bucketBy(n, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )


def bucket_count(*tables: DataFrame, least: int = 8) -> int:
    """A number of buckets for ``tables`` that are joined, so that no bucket has many more than ``BUCKET_ROWS`` rows."""
    return max(least, *(-(-t.count() // BUCKET_ROWS) for t in tables))


def bucketed_order_payment_join(spark: SparkSession, orders_table: str, payments_table: str) -> DataFrame:
    """Join two tables bucketed alike on order_id; the plan has no exchange.

    The merge hint keeps the planner on the bucket-aligned sort-merge join even
    when one side is small enough to broadcast.
    """
    o = spark.table(orders_table).select("order_id", "status", "total_amount").hint("merge")
    p = spark.table(payments_table).select("order_id", "payment_id", "payment_status")
    return o.join(p, "order_id").select("order_id", "status", "total_amount", "payment_id", "payment_status")


BUCKETED_ORDER_PAYMENT_JOIN_SQL = """
SELECT o.order_id, o.status, o.total_amount, p.payment_id, p.payment_status
FROM (SELECT DISTINCT * FROM purchase_order) o JOIN (SELECT DISTINCT * FROM order_payment) p ON o.order_id = p.order_id
"""


# --- runners over an extract folder ---------------------------------------

def run_build_dated_orders(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "dated_orders")
    dated = dated_orders(Extracts(spark, folder).purchase_order)
    dated.write.mode("errorifexists").parquet(f"{out}/orders_dated")
    stored = spark.read.schema(DATED_ORDERS.read_schema).parquet(f"{out}/orders_dated")
    dated_order_key_violations(stored).write.mode("errorifexists").parquet(f"{out}/key_violations")
    return stored


def run_build_dated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "dated_lines")
    x = Extracts(spark, folder)
    dated_order_lines(x.order_line, x.purchase_order).write.mode("errorifexists").parquet(f"{out}/order_item_dated")
    return spark.read.schema(DATED_ORDER_ITEM.read_schema).parquet(f"{out}/order_item_dated")


def run_write_orders_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "orders_partitioned")
    write_range_partitioned(dated_orders(Extracts(spark, folder).purchase_order), out)
    return spark.read.schema(_with_period(DATED_ORDERS.read_schema)).parquet(out)


WRITE_ORDERS_PARTITIONED_SQL = """
SELECT *, CASE
  WHEN order_date >= DATE '2024-05-01' AND order_date < DATE '2024-06-01' THEN '2024_05'
  WHEN order_date >= DATE '2024-06-01' AND order_date < DATE '2024-07-01' THEN '2024_06'
  WHEN order_date >= DATE '2024-07-01' AND order_date < DATE '2024-08-01' THEN '2024_07'
  ELSE 'default' END AS period
FROM (SELECT order_id, customer_id, (order_date AT TIME ZONE 'UTC')::DATE AS order_date, status, total_amount
      FROM (SELECT DISTINCT * FROM purchase_order))
"""


def run_write_lines_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "lines_partitioned")
    write_range_partitioned(Extracts(spark, folder).order_line_dated, out)
    return spark.read.schema(_with_period(DATED_ORDER_ITEM.read_schema)).parquet(out)


WRITE_LINES_PARTITIONED_SQL = """
SELECT *, CASE
  WHEN order_date >= DATE '2024-05-01' AND order_date < DATE '2024-06-01' THEN '2024_05'
  WHEN order_date >= DATE '2024-06-01' AND order_date < DATE '2024-07-01' THEN '2024_06'
  WHEN order_date >= DATE '2024-07-01' AND order_date < DATE '2024-08-01' THEN '2024_07'
  ELSE 'default' END AS period
FROM order_line_dated
"""


def run_read_orders_in_range(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 7, 15), end: dt.date = dt.date(2024, 8, 15)
) -> DataFrame:
    out = work_dir(spark, "orders_partitioned")
    write_range_partitioned(dated_orders(Extracts(spark, folder).purchase_order), out)
    return read_date_range(spark, out, DATED_ORDERS.read_schema, start, end)


READ_ORDERS_IN_RANGE_SQL = f"""
SELECT * FROM ({WRITE_ORDERS_PARTITIONED_SQL})
WHERE order_date >= DATE '2024-07-15' AND order_date < DATE '2024-08-15'
"""


def _clustered_job(spark, folder, name, extract, writer, schema):
    out = f"{work_dir(spark, name)}/table"
    writer(getattr(Extracts(spark, folder), extract), out)
    return spark.read.schema(schema).parquet(out)


def run_write_orders_sorted_by_date(spark: SparkSession, folder: str) -> DataFrame:
    from tendero.sources.tables import ORDERS

    return _clustered_job(spark, folder, "orders_by_date", "purchase_order", write_orders_sorted_by_date, ORDERS.read_schema)


def run_write_lines_sorted_by_product(spark: SparkSession, folder: str) -> DataFrame:
    from tendero.sources.tables import ORDER_ITEM

    return _clustered_job(spark, folder, "lines_by_product", "order_line", write_lines_sorted_by_product, ORDER_ITEM.read_schema)


def run_write_orders_by_customer_recent(spark: SparkSession, folder: str) -> DataFrame:
    from tendero.sources.tables import ORDERS

    return _clustered_job(
        spark, folder, "orders_by_customer", "purchase_order", write_orders_by_customer_recent, ORDERS.read_schema
    )


def run_write_orders_by_date_and_customer(spark: SparkSession, folder: str) -> DataFrame:
    from tendero.sources.tables import ORDERS

    return _clustered_job(
        spark, folder, "orders_by_both", "purchase_order", write_orders_by_date_and_customer, ORDERS.read_schema
    )


def run_write_payments_by_status(spark: SparkSession, folder: str) -> DataFrame:
    from tendero.sources.tables import PAYMENT

    return _clustered_job(spark, folder, "payments_by_status", "order_payment", write_payments_by_status, PAYMENT.read_schema)


COVERING_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
    ]
)


def run_write_lines_covering_product(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered_job(
        spark, folder, "lines_covering", "order_line", write_lines_covering_product, COVERING_SCHEMA
    )


WRITE_LINES_COVERING_PRODUCT_SQL = "SELECT product_id, order_id, quantity, unit_price FROM (SELECT DISTINCT * FROM order_line)"


def run_write_category_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{work_dir(spark, 'category_ids')}/table"
    write_category_product_ids(Extracts(spark, folder).catalog_product, out)
    return spark.read.schema(T.StructType([T.StructField("product_id", T.LongType())])).parquet(out)


def revenue_by_status_partitioned(spark: SparkSession, orders_path: str, lines_path: str, month: str = "2024-06") -> DataFrame:
    """Item revenue per order status for one month, reading only that month's ranges of both stored tables."""
    days = month_days(month)
    orders = read_date_range(spark, orders_path, DATED_ORDERS.read_schema, *days)
    lines = read_date_range(spark, lines_path, DATED_ORDER_ITEM.read_schema, *days)
    return revenue_per_status(orders.select("order_id", "status").distinct(), lines)


def run_revenue_by_status_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    x, out = Extracts(spark, folder), work_dir(spark, "status_revenue")
    write_range_partitioned(dated_orders(x.purchase_order), f"{out}/orders")
    write_range_partitioned(x.order_line_dated, f"{out}/lines")
    return revenue_by_status_partitioned(spark, f"{out}/orders", f"{out}/lines")


def run_top_cities_from_stored_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The category question answered from the narrow line copy and the category subset."""
    x = Extracts(spark, folder)
    lines, products = run_write_lines_covering_product(spark, folder), run_write_category_product_ids(spark, folder)
    return top_cities_from_copies(x.shopper, x.purchase_order, lines, products)


def run_bucketed_order_payment_join(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    x = Extracts(spark, folder)
    n = n or bucket_count(x.purchase_order, x.order_payment)
    out = work_dir(spark, "bucketed")
    tag = uuid.uuid4().hex[:10]
    orders_table, payments_table = f"orders_bucketed_{tag}", f"payments_bucketed_{tag}"
    write_bucketed(x.purchase_order, orders_table, "order_id", n, f"{out}/orders")
    write_bucketed(x.order_payment, payments_table, "order_id", n, f"{out}/payments")
    return bucketed_order_payment_join(spark, orders_table, payments_table)


# --- refresh after a load ---------------------------------------------------

def refresh_layouts(spark: SparkSession, x: Extracts, target: str, buckets: int | None = None) -> DataFrame:
    """Rebuild every derived layout from the current tables into a new generation under ``target``.

    Layouts go stale with each load, unlike indexes, so all of them are
    rebuilt together: sorted and narrow copies, the category subset, the
    bucketed pair, the trigram postings and the range partitions. Each refresh
    writes a fresh generation folder, so readers of the previous generation
    are never disturbed and nothing already stored is replaced. Returns
    (layout, path, rows) as read back from what was written.
    """
    from tendero.operators.trigrams import write_postings
    from tendero.plans.search import email_trigrams, product_name_trigrams

    ensure_settings(spark)
    tag = uuid.uuid4().hex[:10]
    generation = f"{target}/gen-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{tag}"
    built: list[tuple[str, str]] = []

    jobs = [
        ("orders_sorted_by_date", lambda p: write_orders_sorted_by_date(x.purchase_order, p)),
        ("lines_sorted_by_product", lambda p: write_lines_sorted_by_product(x.order_line, p)),
        ("orders_by_customer_recent", lambda p: write_orders_by_customer_recent(x.purchase_order, p)),
        ("payments_by_status", lambda p: write_payments_by_status(x.order_payment, p)),
        ("lines_covering_product", lambda p: write_lines_covering_product(x.order_line, p)),
        ("category_product_ids", lambda p: write_category_product_ids(x.catalog_product, p)),
        ("email_trigrams", lambda p: write_postings(email_trigrams(x.shopper), p, "customer_id")),
        ("product_name_trigrams", lambda p: write_postings(product_name_trigrams(x.catalog_product), p, "product_id")),
        ("orders_partitioned", lambda p: write_range_partitioned(dated_orders(x.purchase_order), p)),
        ("lines_partitioned", lambda p: write_range_partitioned(x.order_line_dated, p)),
    ]
    for name, job in jobs:
        path = f"{generation}/{name}"
        job(path)
        built.append((name, path))
    buckets = buckets or bucket_count(x.purchase_order, x.order_payment)
    for name, df in (("orders_bucketed", x.purchase_order), ("payments_bucketed", x.order_payment)):
        path = f"{generation}/{name}"
        write_bucketed(df, f"{name}_{tag}", "order_id", buckets, path)
        built.append((name, path))
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in built]
    return spark.createDataFrame(rows, "layout string, path string, rows bigint")


def run_refresh_layouts_after_load(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_layouts(spark, Extracts(spark, folder), work_dir(spark, "layouts"))


# A clustered copy holds exactly the distinct rows of its source.
ORDERS_COPY_SQL = "SELECT DISTINCT * FROM purchase_order"
LINES_COPY_SQL = "SELECT DISTINCT * FROM order_line"
PAYMENTS_COPY_SQL = "SELECT DISTINCT * FROM order_payment"
