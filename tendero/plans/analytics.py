"""The shop's analytical queries.

Each query is a function of DataFrames. Tuned forms are used throughout:
calendar filters are half-open ranges on the raw column (pushed into the
Parquet scan), and sums are taken per join key before joining to a dimension,
so that a very frequent product or customer never lands in one join task.

Repeated rows are handled as each query requires: exact repeats count once,
and order rows that differ only in status count once wherever the status is
not part of the answer.

The ``*_SQL`` constants state the same queries, with default parameters, in
SQL over tables registered under their extract names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.periods import (
    day_bounds,
    in_range,
    local_day,
    month_bounds,
    month_days,
    year_bounds,
)
from tendero.functions.text import like_literal
from tendero.sources.tables import Extracts

MONEY_SUM = "decimal(38,2)"


def order_facts(orders: DataFrame) -> DataFrame:
    """Order rows with the status dropped and repeats removed.

    Status updates of one order are re-sent rows that differ only in status;
    queries that do not report the status count each order once.
    """
    return orders.select("order_id", "customer_id", "order_date", "total_amount").distinct()


def line_revenue() -> F.Column:
    """quantity x unit_price; null when either factor is null."""
    return F.col("quantity") * F.col("unit_price")


def _top(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_first(measure), F.asc_nulls_first(key)).limit(k)


# --- support look-up -------------------------------------------------------

def customers_by_email(shopper: DataFrame, needle: str = "customer123") -> DataFrame:
    """Shoppers whose email contains ``needle`` exactly as written; no limit."""
    return shopper.distinct().where(F.col("email").contains(F.lit(needle))).select("name", "email")


CUSTOMERS_BY_EMAIL_SQL = """
SELECT name, email FROM (SELECT DISTINCT * FROM shopper)
WHERE contains(email, 'customer123')
"""


# --- order counts ----------------------------------------------------------

def orders_in_year(orders: DataFrame, year: int = 2023, tz: str = "UTC", form: str = "bounds") -> DataFrame:
    """Number of orders placed in a calendar year of ``tz``.

    ``form='bounds'`` compares the raw timestamp with the two year bounds, so
    the filter reaches the scan; ``form='extract'`` takes the year of each
    timestamp and gives the same count.
    """
    facts = order_facts(orders)
    if form == "bounds":
        facts = facts.where(in_range("order_date", year_bounds(year, tz)))
    else:
        facts = facts.where(F.year(local_day("order_date", tz)) == F.lit(year))
    return facts.agg(F.count(F.lit(1)).alias("n"))


ORDERS_IN_YEAR_SQL = """
SELECT count(*)::BIGINT AS n FROM (
  SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchase_order)
WHERE order_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND order_date <  TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""


def orders_on_day(orders: DataFrame, day: str = "2023-11-15", tz: str = "UTC", form: str = "bounds") -> DataFrame:
    """Number of orders placed on one local calendar day of ``tz``."""
    facts = order_facts(orders)
    if form == "bounds":
        facts = facts.where(in_range("order_date", day_bounds(day, tz)))
    else:
        facts = facts.where(local_day("order_date", tz) == F.lit(day).cast("date"))
    return facts.agg(F.count(F.lit(1)).alias("n"))


ORDERS_ON_DAY_SQL = """
SELECT count(*)::BIGINT AS n FROM (
  SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchase_order)
WHERE order_date >= TIMESTAMPTZ '2023-11-15 00:00:00+00'
  AND order_date <  TIMESTAMPTZ '2023-11-16 00:00:00+00'
"""


# --- revenue by place ------------------------------------------------------

def top_cities_for_category(
    shopper: DataFrame,
    orders: DataFrame,
    order_line: DataFrame,
    catalog: DataFrame,
    category: str = "Electrónica",
    year: int = 2024,
    k: int = 5,
) -> DataFrame:
    """Top ``k`` shopper cities by item revenue for one category and year.

    Lines are narrowed to the category's products (a semi join) and to the
    year's orders, summed per customer, and only then joined to shoppers.
    """
    category_ids = catalog.where(F.col("category") == F.lit(category)).select("product_id").distinct()
    year_orders = (
        orders.where(in_range("order_date", year_bounds(year))).select("order_id", "customer_id").distinct()
    )
    lines = order_line.join(category_ids, "product_id", "left_semi")
    per_customer = (
        lines.join(year_orders, "order_id")
        .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "customer_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    cities = shopper.select("customer_id", "city").distinct()
    per_city = (
        per_customer.join(cities, "customer_id")
        .groupBy("city")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))
    )
    return _top(per_city, "total_revenue", "city", k)


def top_cities_from_copies(
    shopper: DataFrame, orders: DataFrame, lines: DataFrame, category_ids: DataFrame, year: int = 2024, k: int = 5
) -> DataFrame:
    """As ``top_cities_for_category``, from lines free of repeats and the ids of one category's products."""
    year_orders = orders.where(in_range("order_date", year_bounds(year))).select("order_id", "customer_id").distinct()
    per_order = (
        lines.join(category_ids, "product_id", "left_semi").groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    )
    per_customer = per_order.join(year_orders, "order_id").groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    per_city = (
        per_customer.join(shopper.select("customer_id", "city").distinct(), "customer_id")
        .groupBy("city")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))
    )
    return _top(per_city, "total_revenue", "city", k)


TOP_CITIES_FOR_CATEGORY_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_line),
orders_y AS (
  SELECT DISTINCT order_id, customer_id FROM purchase_order
  WHERE order_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND order_date <  TIMESTAMPTZ '2025-01-01 00:00:00+00'),
cat AS (SELECT DISTINCT product_id FROM catalog_product WHERE category = 'Electrónica'),
shop AS (SELECT customer_id, city FROM (SELECT DISTINCT * FROM shopper))
SELECT s.city, sum(i.quantity * i.unit_price)::DECIMAL(38,2) AS total_revenue
FROM items i
JOIN cat c ON i.product_id = c.product_id
JOIN orders_y o ON i.order_id = o.order_id
JOIN shop s ON o.customer_id = s.customer_id
GROUP BY s.city
ORDER BY total_revenue DESC NULLS FIRST, s.city ASC NULLS FIRST
LIMIT 5
"""


def sales_by_city(shopper: DataFrame, orders: DataFrame, year: int = 2023, tz: str = "UTC") -> DataFrame:
    """Sum of order totals per shopper city for one year, largest first."""
    per_customer = (
        order_facts(orders)
        .where(in_range("order_date", year_bounds(year, tz)))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("sales"))
    )
    cities = shopper.select("customer_id", "city").distinct()
    return (
        per_customer.join(cities, "customer_id")
        .groupBy("city")
        .agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales"))
        .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_first("city"))
    )


SALES_BY_CITY_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchase_order
  WHERE order_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND order_date <  TIMESTAMPTZ '2024-01-01 00:00:00+00'),
s AS (SELECT customer_id, city FROM (SELECT DISTINCT * FROM shopper))
SELECT s.city, sum(o.total_amount)::DECIMAL(38,2) AS total_sales
FROM o JOIN s ON o.customer_id = s.customer_id
GROUP BY s.city
"""


# --- best sellers ----------------------------------------------------------

def units_per_product(order_line: DataFrame) -> DataFrame:
    """Units sold per product over distinct lines (partial sums before the shuffle)."""
    lines = order_line.select("order_item_id", "product_id", "quantity").distinct()
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def top_products_by_name(order_line: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling product names by units; products sharing a name sum together."""
    names = catalog.select("product_id", "name").distinct()
    per_name = (
        units_per_product(order_line)
        .join(names, "product_id")
        .groupBy("name")
        .agg(F.sum("units").cast("bigint").alias("total_sold"))
    )
    return _top(per_name, "total_sold", "name", k)


TOP_PRODUCTS_BY_NAME_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_line) GROUP BY product_id),
p AS (SELECT product_id, name FROM (SELECT DISTINCT * FROM catalog_product))
SELECT p.name, sum(u.units)::BIGINT AS total_sold
FROM u JOIN p ON u.product_id = p.product_id
GROUP BY p.name
ORDER BY total_sold DESC NULLS FIRST, p.name ASC NULLS FIRST
LIMIT 10
"""


def top_products_by_id(order_line: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling products by units per product id, labelled with the name."""
    names = catalog.select("product_id", "name").distinct()
    ranked = units_per_product(order_line).join(names, "product_id").orderBy(
        F.desc_nulls_first("units"), F.asc("product_id")
    )
    return ranked.limit(k).select("name", F.col("units").cast("bigint").alias("total_sold"))


TOP_PRODUCTS_BY_ID_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_line) GROUP BY product_id),
p AS (SELECT product_id, name FROM (SELECT DISTINCT * FROM catalog_product))
SELECT name, total_sold FROM (
  SELECT p.name, u.units::BIGINT AS total_sold, u.product_id
  FROM u JOIN p ON u.product_id = p.product_id
  ORDER BY u.units DESC NULLS FIRST, u.product_id ASC
  LIMIT 10)
"""


# --- recent orders ---------------------------------------------------------

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def _recency_order():
    # The last key only breaks ties between re-sent rows that differ in total alone.
    return [F.desc("order_date"), F.asc("order_id"), F.asc_nulls_first("status"), F.asc_nulls_first("total_amount")]


def latest_orders_for_customer(orders: DataFrame, customer_id: int = 12345, n: int = 20) -> DataFrame:
    """One customer's ``n`` most recent order rows."""
    return (
        orders.where(F.col("customer_id") == F.lit(customer_id))
        .select(*ORDER_COLUMNS)
        .distinct()
        .orderBy(*_recency_order())
        .limit(n)
    )


LATEST_ORDERS_FOR_CUSTOMER_SQL = """
SELECT * FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount FROM purchase_order)
WHERE customer_id = 12345
ORDER BY order_date DESC, order_id ASC, status ASC NULLS FIRST, total_amount ASC NULLS FIRST
LIMIT 20
"""


def latest_orders_per_customer(orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent order rows of every customer, ranked from 1.

    The rank filter is applied per map partition before the shuffle, so a
    customer with very many orders sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy("customer_id").orderBy(*_recency_order())
    return (
        orders.where(F.col("customer_id").isNotNull())
        .select(*ORDER_COLUMNS)
        .distinct()
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= F.lit(n))
    )


LATEST_ORDERS_PER_CUSTOMER_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY order_date DESC, order_id ASC, status ASC NULLS FIRST, total_amount ASC NULLS FIRST)::INTEGER AS rn
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount FROM purchase_order)
  WHERE customer_id IS NOT NULL)
WHERE rn <= 20
"""


# --- catalog search --------------------------------------------------------

def search_products_by_name(catalog: DataFrame, needle: str = "42", limit: int = 50, form: str = "ilike") -> DataFrame:
    """Products whose name contains ``needle`` ignoring case; first ``limit`` by id.

    ``form='ilike'`` uses a case-blind LIKE with the needle escaped;
    ``form='lower'`` compares lower-cased name and needle. Both give the same rows.
    """
    if form == "ilike":
        cond = F.col("name").ilike(like_literal(needle))
    else:
        cond = F.lower(F.col("name")).contains(F.lit(needle.lower()))
    return catalog.distinct().where(cond).orderBy(F.asc("product_id")).limit(limit)


SEARCH_PRODUCTS_BY_NAME_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM catalog_product)
WHERE contains(lower(name), '42')
ORDER BY product_id
LIMIT 50
"""


# --- payments and status ---------------------------------------------------

def payments_by_order_status(payment: DataFrame, orders: DataFrame, payment_status: str = "APPROVED") -> DataFrame:
    """Matching payment attempts per order status, largest first."""
    per_order = (
        payment.where(F.col("payment_status") == F.lit(payment_status))
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    statuses = orders.select("order_id", "status").distinct()
    return (
        per_order.join(statuses, "order_id")
        .groupBy("status")
        .agg(F.sum("attempts").cast("bigint").alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("status"))
    )


PAYMENTS_BY_ORDER_STATUS_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payment WHERE payment_status = 'APPROVED'),
o AS (SELECT DISTINCT order_id, status FROM purchase_order)
SELECT o.status, count(*)::BIGINT AS n
FROM p JOIN o ON p.order_id = o.order_id
GROUP BY o.status
"""


def _month_statuses(orders: DataFrame, month: str) -> DataFrame:
    return orders.where(in_range("order_date", month_bounds(month))).select("order_id", "status").distinct()


def revenue_by_status_in_month(orders: DataFrame, order_line: DataFrame, month: str = "2024-06") -> DataFrame:
    """Item revenue per order status for orders placed in one month.

    Lines are joined to the month's (order, status) pairs on order_id, and the
    repeats are removed on the join's own partitioning, so the line table is
    shuffled once.
    """
    statuses = _month_statuses(orders, month)
    paired = order_line.join(statuses, "order_id").distinct()
    return (
        paired.groupBy("status")
        .agg(F.sum(line_revenue()).cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_first("status"))
    )


REVENUE_BY_STATUS_IN_MONTH_SQL = """
WITH o AS (SELECT DISTINCT order_id, status FROM purchase_order
  WHERE order_date >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    AND order_date <  TIMESTAMPTZ '2024-07-01 00:00:00+00'),
i AS (SELECT DISTINCT * FROM order_line)
SELECT o.status, sum(i.quantity * i.unit_price)::DECIMAL(38,2) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY o.status
"""


def revenue_by_status_dated_lines(orders: DataFrame, dated_lines: DataFrame, month: str = "2024-06") -> DataFrame:
    """Item revenue per order status for one month, filtering both sides by date.

    The lines carry their own date, so their scan is cut to the month (or to
    its partition) before any join.
    """
    start, end = month_days(month)
    lines = dated_lines.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return revenue_per_status(_month_statuses(orders, month), lines)


def revenue_per_status(statuses: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue of ``lines`` per status, over distinct (order_id, status) pairs; summed per order before the join."""
    per_order = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    return (
        per_order.join(statuses, "order_id")
        .groupBy("status")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_first("status"))
    )


REVENUE_BY_STATUS_DATED_LINES_SQL = """
WITH o AS (SELECT DISTINCT order_id, status FROM purchase_order
  WHERE order_date >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    AND order_date <  TIMESTAMPTZ '2024-07-01 00:00:00+00'),
i AS (SELECT * FROM order_line_dated WHERE order_date >= DATE '2024-06-01' AND order_date < DATE '2024-07-01')
SELECT o.status, sum(i.quantity * i.unit_price)::DECIMAL(38,2) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY o.status
"""


def top_products_in_month(dated_lines: DataFrame, month: str = "2024-06", k: int = 10) -> DataFrame:
    """Top products by units in one month from dated lines, with no join."""
    start, end = month_days(month)
    per_product = (
        dated_lines.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    return _top(per_product, "units", "product_id", k)


TOP_PRODUCTS_IN_MONTH_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS units FROM order_line_dated
WHERE order_date >= DATE '2024-06-01' AND order_date < DATE '2024-07-01'
GROUP BY product_id
ORDER BY units DESC NULLS FIRST, product_id ASC
LIMIT 10
"""


# --- runners over an extract folder ---------------------------------------

def run_customers_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_email(Extracts(spark, folder).shopper)


def run_orders_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return orders_in_year(Extracts(spark, folder).purchase_order)


def run_orders_on_day(spark: SparkSession, folder: str) -> DataFrame:
    return orders_on_day(Extracts(spark, folder).purchase_order)


def run_top_cities_for_category(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return top_cities_for_category(x.shopper, x.purchase_order, x.order_line, x.catalog_product)


def run_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales_by_city(x.shopper, x.purchase_order)


def run_top_products_by_name(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return top_products_by_name(x.order_line, x.catalog_product)


def run_top_products_by_id(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return top_products_by_id(x.order_line, x.catalog_product)


def run_latest_orders_for_customer(spark: SparkSession, folder: str) -> DataFrame:
    return latest_orders_for_customer(Extracts(spark, folder).purchase_order)


def run_latest_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return latest_orders_per_customer(Extracts(spark, folder).purchase_order)


def run_search_products_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return search_products_by_name(Extracts(spark, folder).catalog_product)


def run_payments_by_order_status(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return payments_by_order_status(x.order_payment, x.purchase_order)


def run_revenue_by_status_in_month(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return revenue_by_status_in_month(x.purchase_order, x.order_line)


def run_revenue_by_status_dated_lines(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return revenue_by_status_dated_lines(x.purchase_order, x.order_line_dated)


def run_top_products_in_month(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_in_month(Extracts(spark, folder).order_line_dated)
