"""Synthetic shop data of any size, repeatable and valid by construction.

Every table is ``spark.range`` plus column expressions, so generation runs on
the executors with no driver-side loop and no shuffle. Every value is drawn
from a hash of (seed, column, id), so equal parameters give identical rows
on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.draws import cents_between, pick, rounded_index, sql_uniform, uniform
from tendero.session import ensure_settings, work_dir
from tendero.sources.tables import CUSTOMER, MODEL_TABLES, ORDER_ITEM, ORDER_STATUSES, ORDERS, PAYMENT, PRODUCT, Extracts

# Label lists of the generated shop, in the order the draws index them.
CITIES = ["Medellín", "Bogotá", "Cali", "Barranquilla", "Bucaramanga", "Cartagena", "Manizales", "Pereira", "Santa Marta", "Ibagué"]
CATEGORIES = ["Electrónica", "Hogar", "Deportes", "Libros", "Moda", "Juguetes", "Salud", "Alimentos", "Automotor", "Ferretería"]
PAYMENT_METHODS = ["CARD", "PSE", "CASH_ON_DELIVERY", "TRANSFER", "WALLET"]
PAYMENT_STATUSES = ["APPROVED", "REJECTED", "PENDING"]

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MICROS_PER_YEAR = 365.25 * 86_400_000_000
MICROS_3_HOURS = 3 * 3_600_000_000


def _micros(ts: dt.datetime) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def _ids(spark: SparkSession, n: int, name: str):
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def _before(as_of: dt.datetime, years: float, u) -> F.Column:
    span = MICROS_PER_YEAR * years
    return F.timestamp_micros(F.lit(_micros(as_of)) - F.floor(u * F.lit(span)).cast("bigint"))


def generate_customers(spark: SparkSession, n: int, seed: int = 42, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Customers 1..n: name and email from the id, a city, signed up within 8 years of ``as_of``."""
    cid = F.col("customer_id")
    return _ids(spark, n, "customer_id").select(
        cid,
        F.concat(F.lit("Customer "), cid.cast("string")).alias("name"),
        F.concat(F.lit("customer"), cid.cast("string"), F.lit("@example.com")).alias("email"),
        pick(CITIES, uniform(seed, "city", cid)).alias("city"),
        _before(as_of, 8, uniform(seed, "created_at", cid)).alias("created_at"),
    )


def generate_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Products 1..n: name from the id, a category, price 10.00 to 1000.00."""
    pid = F.col("product_id")
    return _ids(spark, n, "product_id").select(
        pid,
        F.concat(F.lit("Product "), pid.cast("string")).alias("name"),
        pick(CATEGORIES, uniform(seed, "category", pid)).alias("category"),
        cents_between(1000, 100000, uniform(seed, "price", pid)).alias("price"),
    )


def generate_orders(spark: SparkSession, n: int, n_customers: int, seed: int = 42, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders 1..n by customers 1..n_customers, placed within 5 years of ``as_of``."""
    oid = F.col("order_id")
    return _ids(spark, n, "order_id").select(
        oid,
        (F.lit(1) + rounded_index(uniform(seed, "customer_id", oid), n_customers - 1)).cast("bigint").alias("customer_id"),
        _before(as_of, 5, uniform(seed, "order_date", oid)).alias("order_date"),
        pick(list(ORDER_STATUSES), uniform(seed, "status", oid)).alias("status"),
        cents_between(1000, 81000, uniform(seed, "total_amount", oid)).alias("total_amount"),
    )


def generate_order_items(spark: SparkSession, n_orders: int, n_products: int, seed: int = 42) -> DataFrame:
    """Exactly four items per order: item ids 1..4n, consecutive per order."""
    iid = F.col("order_item_id")
    return _ids(spark, 4 * n_orders, "order_item_id").select(
        iid,
        (F.lit(1) + F.expr("(order_item_id - 1) div 4")).cast("bigint").alias("order_id"),
        (F.lit(1) + rounded_index(uniform(seed, "product_id", iid), n_products - 1)).cast("bigint").alias("product_id"),
        (F.lit(1) + rounded_index(uniform(seed, "quantity", iid), 4)).cast("int").alias("quantity"),
        cents_between(500, 40500, uniform(seed, "unit_price", iid)).alias("unit_price"),
    )


def generate_payments(orders: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """One payment for each of the first ``n`` orders (default 80%), up to 3 hours after it.

    ``n`` defaults to 80% of the order ids, read from the order table's
    largest id (one aggregate), since generated ids run from 1 without gaps.
    """
    if n is None:
        n = int(orders.agg(F.max("order_id")).first()[0] or 0) * 8 // 10
    oid = F.col("order_id")
    return orders.where(oid <= F.lit(n)).select(
        oid.alias("payment_id"),
        oid,
        F.timestamp_micros(
            F.unix_micros("order_date") + F.floor(uniform(seed, "payment_date", oid) * F.lit(float(MICROS_3_HOURS))).cast("bigint")
        ).alias("payment_date"),
        pick(PAYMENT_METHODS, uniform(seed, "payment_method", oid)).alias("payment_method"),
        pick(PAYMENT_STATUSES, uniform(seed, "payment_status", oid)).alias("payment_status"),
    )


def write_dataset(
    spark: SparkSession,
    target: str,
    n_customers: int = 1_000_000,
    n_products: int = 100_000,
    n_orders: int = 5_000_000,
    seed: int = 42,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Generate, check and write the five tables; return (table, rows).

    Parents are written before children and read back, so payments are drawn
    from the stored orders. The key, reference and value-rule checks run on
    the written tables before the load is declared good, and column
    statistics are written beside them.
    """
    from tendero.plans.audits import profile_columns_approx
    from tendero.plans.loads import load_violations

    ensure_settings(spark)
    built = {
        "customer": generate_customers(spark, n_customers, seed, as_of),
        "product": generate_products(spark, n_products, seed),
        "orders": generate_orders(spark, n_orders, n_customers, seed, as_of),
        "order_item": generate_order_items(spark, n_orders, n_products, seed),
    }
    for name in ("customer", "product", "orders", "order_item"):
        built[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    specs = {s.name: s for s in MODEL_TABLES}
    stored = {name: spark.read.schema(specs[name].read_schema).parquet(f"{target}/{name}") for name in built}
    generate_payments(stored["orders"], n_orders * 8 // 10, seed).write.mode("errorifexists").parquet(f"{target}/payment")
    stored["payment"] = spark.read.schema(PAYMENT.read_schema).parquet(f"{target}/payment")

    as_extracts = {
        "shopper": stored["customer"],
        "catalog_product": stored["product"],
        "purchase_order": stored["orders"],
        "order_line": stored["order_item"],
        "order_payment": stored["payment"],
    }
    problems = load_violations(as_extracts).collect()
    if problems:
        raise ValueError(f"generated tables break the schema rules: {problems}")
    profile_columns_approx(as_extracts, names=tuple(as_extracts)).write.mode("errorifexists").parquet(f"{target}/_profile")
    counts = [(name, stored[name].count()) for name in ("customer", "product", "orders", "order_item", "payment")]
    return spark.createDataFrame(counts, "table string, rows bigint")


# --- runners over an extract folder ---------------------------------------
# The registered runners size each generated table by the matching extract,
# so the work grows with the data; the extract's rows are otherwise unused.

def _size(spark: SparkSession, folder: str, extract: str) -> int:
    return getattr(Extracts(spark, folder), extract).count()


def run_generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return generate_customers(spark, _size(spark, folder, "shopper"))


def run_generate_products(spark: SparkSession, folder: str) -> DataFrame:
    return generate_products(spark, _size(spark, folder, "catalog_product"))


def run_generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return generate_orders(spark, _size(spark, folder, "purchase_order"), _size(spark, folder, "shopper"))


def run_generate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return generate_order_items(spark, _size(spark, folder, "purchase_order"), _size(spark, folder, "catalog_product"))


def run_generate_payments(spark: SparkSession, folder: str) -> DataFrame:
    orders = generate_orders(spark, _size(spark, folder, "purchase_order"), _size(spark, folder, "shopper"))
    return generate_payments(orders)


def run_generate_benchmark_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return write_dataset(
        spark,
        work_dir(spark, "generated"),
        n_customers=_size(spark, folder, "shopper"),
        n_products=_size(spark, folder, "catalog_product"),
        n_orders=_size(spark, folder, "purchase_order"),
    )


# --- the same tables in SQL -----------------------------------------------

AS_OF_MICROS = _micros(AS_OF)


def _sql_pick(values: list[str], u: str) -> str:
    items = ", ".join("'" + v + "'" for v in values)
    return f"[{items}][CAST(floor({u} * {float(len(values) - 1)} + 0.5) AS INTEGER) + 1]"


def _sql_cents(lo: int, hi: int, u: str) -> str:
    return f"(({lo} + floor({u} * {float(hi - lo)} + 0.5))::DECIMAL(14,0) / 100)::DECIMAL(12,2)"


def _sql_before(years: float, u: str) -> str:
    return f"make_timestamp({AS_OF_MICROS} - CAST(floor({u} * {MICROS_PER_YEAR * years}) AS BIGINT))"


GENERATE_CUSTOMERS_SQL = f"""
SELECT id AS customer_id, 'Customer ' || id AS name, 'customer' || id || '@example.com' AS email,
       {_sql_pick(CITIES, sql_uniform(42, 'city', 'id'))} AS city,
       {_sql_before(8, sql_uniform(42, 'created_at', 'id'))} AS created_at
FROM range(1, (SELECT count(*) FROM shopper) + 1) t(id)
"""

GENERATE_PRODUCTS_SQL = f"""
SELECT id AS product_id, 'Product ' || id AS name,
       {_sql_pick(CATEGORIES, sql_uniform(42, 'category', 'id'))} AS category,
       {_sql_cents(1000, 100000, sql_uniform(42, 'price', 'id'))} AS price
FROM range(1, (SELECT count(*) FROM catalog_product) + 1) t(id)
"""

GENERATE_ORDERS_SQL = f"""
SELECT id AS order_id,
       (1 + floor({sql_uniform(42, 'customer_id', 'id')} * ((SELECT count(*) FROM shopper) - 1) + 0.5))::BIGINT AS customer_id,
       {_sql_before(5, sql_uniform(42, 'order_date', 'id'))} AS order_date,
       {_sql_pick(list(ORDER_STATUSES), sql_uniform(42, 'status', 'id'))} AS status,
       {_sql_cents(1000, 81000, sql_uniform(42, 'total_amount', 'id'))} AS total_amount
FROM range(1, (SELECT count(*) FROM purchase_order) + 1) t(id)
"""

GENERATE_ORDER_ITEMS_SQL = f"""
SELECT id AS order_item_id, (1 + (id - 1) // 4)::BIGINT AS order_id,
       (1 + floor({sql_uniform(42, 'product_id', 'id')} * ((SELECT count(*) FROM catalog_product) - 1) + 0.5))::BIGINT AS product_id,
       (1 + floor({sql_uniform(42, 'quantity', 'id')} * 4.0 + 0.5))::INTEGER AS quantity,
       {_sql_cents(500, 40500, sql_uniform(42, 'unit_price', 'id'))} AS unit_price
FROM range(1, 4 * (SELECT count(*) FROM purchase_order) + 1) t(id)
"""

GENERATE_PAYMENTS_SQL = f"""
WITH o AS ({GENERATE_ORDERS_SQL})
SELECT order_id AS payment_id, order_id,
       make_timestamp(epoch_us(order_date) + CAST(floor({sql_uniform(42, 'payment_date', 'order_id')} * {float(MICROS_3_HOURS)}) AS BIGINT)) AS payment_date,
       {_sql_pick(PAYMENT_METHODS, sql_uniform(42, 'payment_method', 'order_id'))} AS payment_method,
       {_sql_pick(PAYMENT_STATUSES, sql_uniform(42, 'payment_status', 'order_id'))} AS payment_status
FROM o WHERE order_id <= (SELECT count(*) FROM purchase_order) * 8 // 10
"""
