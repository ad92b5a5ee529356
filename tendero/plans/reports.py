"""Sales, customer and basket reports for dashboards and marketing.

All calendar parts are UTC. Sums are taken per join key before any join to a
dimension, and repeats are removed on the partitioning a join already made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.periods import MICROS_PER_DAY, in_range, month_label, utc_day, utc_month, year_bounds
from tendero.functions.text import email_key
from tendero.operators.asof import next_match_time
from tendero.operators.ranking import global_position
from tendero.plans.analytics import MONEY_SUM, line_revenue, order_facts, units_per_product
from tendero.plans.loads import merge_snapshots
from tendero.sources.tables import ORDER_STATUSES, Extracts


def _cities(shopper: DataFrame) -> DataFrame:
    return shopper.select("customer_id", "city").distinct()


# --- sales over time -------------------------------------------------------

def sales_by_city_by_year(shopper: DataFrame, orders: DataFrame) -> DataFrame:
    """Order totals per city and UTC year, with the previous year's total and the change."""
    per_customer = (
        order_facts(orders)
        .groupBy("customer_id", F.year(utc_day("order_date")).alias("year"))
        .agg(F.sum("total_amount").alias("sales"))
    )
    per_city = (
        per_customer.join(_cities(shopper), "customer_id")
        .groupBy("city", "year")
        .agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales"))
    )
    # Exactly the year before, not merely the previous year that has a row.
    prev = Window.partitionBy("city").orderBy("year").rangeBetween(-1, -1)
    return per_city.select(
        "city",
        F.col("year").cast("int").alias("year"),
        "total_sales",
        F.max("total_sales").over(prev).alias("previous_sales"),
    ).withColumn("change", (F.col("total_sales") - F.col("previous_sales")).cast(MONEY_SUM))


SALES_BY_CITY_BY_YEAR_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchase_order),
s AS (SELECT customer_id, city FROM (SELECT DISTINCT * FROM shopper)),
y AS (SELECT s.city, year(o.order_date AT TIME ZONE 'UTC')::INTEGER AS year, sum(o.total_amount)::DECIMAL(38,2) AS total_sales
      FROM o JOIN s ON o.customer_id = s.customer_id GROUP BY s.city, year(o.order_date AT TIME ZONE 'UTC'))
SELECT a.city, a.year, a.total_sales, b.total_sales AS previous_sales,
       (a.total_sales - b.total_sales)::DECIMAL(38,2) AS change
FROM y a LEFT JOIN y b ON a.city IS NOT DISTINCT FROM b.city AND b.year = a.year - 1
"""


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Per UTC day: orders, buyers, gross order value and cancelled orders."""
    o = orders.select(utc_day("order_date").alias("day"), "order_id", "customer_id", "status", "total_amount")
    counts = (
        o.groupBy("day", "order_id")
        .agg(F.max(F.coalesce(F.col("status") == F.lit("CANCELLED"), F.lit(False))).cast("int").alias("c"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("c").cast("bigint").alias("cancelled"))
    )
    gross = (
        o.select("day", "order_id", "total_amount").distinct().groupBy("day").agg(F.sum("total_amount").cast(MONEY_SUM).alias("gross"))
    )
    buyers = (
        o.where(F.col("customer_id").isNotNull())
        .select("day", "customer_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    return (
        counts.join(gross, "day", "left")
        .join(buyers, "day", "left")
        .select("day", "orders", F.coalesce("buyers", F.lit(0)).alias("buyers"), "gross", "cancelled")
    )


DAILY_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT (order_date AT TIME ZONE 'UTC')::DATE AS day, * FROM purchase_order),
g AS (SELECT day, sum(total_amount) AS gross FROM (SELECT DISTINCT day, order_id, total_amount FROM o) GROUP BY day),
c AS (SELECT day, count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS buyers,
             count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END)::BIGINT AS cancelled
      FROM o GROUP BY day)
SELECT c.day, c.orders, c.buyers, g.gross::DECIMAL(38,2) AS gross, c.cancelled FROM c JOIN g ON c.day = g.day
"""


def monthly_revenue_by_category(order_line: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item revenue and units per UTC month of the order and product category.

    Repeated lines are removed before the join (no filter narrows them first),
    so the join on the order id is free to split a very busy order, and sums
    per (month, product) are taken partially before the next shuffle.
    """
    months = orders.select("order_id", utc_month("order_date").alias("month")).distinct()
    per_product = (
        order_line.distinct()
        .join(months, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    )
    categories = catalog.select("product_id", "category").distinct()
    return (
        per_product.join(categories, "product_id")
        .groupBy("month", "category")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    )


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
WITH m AS (SELECT DISTINCT order_id, strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS month FROM purchase_order),
i AS (SELECT DISTINCT * FROM order_line),
p AS (SELECT product_id, category FROM (SELECT DISTINCT * FROM catalog_product))
SELECT m.month, p.category, sum(i.quantity * i.unit_price)::DECIMAL(38,2) AS revenue, sum(i.quantity)::BIGINT AS units
FROM i JOIN m ON i.order_id = m.order_id JOIN p ON i.product_id = p.product_id
GROUP BY m.month, p.category
"""


# --- customers -------------------------------------------------------------

def customer_lifetime_value(shopper: DataFrame, orders: DataFrame) -> DataFrame:
    """Per shopper: orders, total spent, first and last order time."""
    per_order = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(
            F.sum_distinct("total_amount").alias("spent"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("spent").alias("spent"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    customers = shopper.select("customer_id").distinct()
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        "first_order",
        "last_order",
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH po AS (SELECT customer_id, order_id, sum(DISTINCT total_amount) AS spent, min(order_date) AS f, max(order_date) AS l
            FROM purchase_order WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id),
pc AS (SELECT customer_id, count(*) AS orders, sum(spent) AS spent, min(f) AS f, max(l) AS l FROM po GROUP BY customer_id),
c AS (SELECT DISTINCT customer_id FROM shopper)
SELECT c.customer_id, coalesce(pc.orders, 0)::BIGINT AS orders, coalesce(pc.spent, 0)::DECIMAL(38,2) AS total_spent,
       pc.f AS first_order, pc.l AS last_order
FROM c LEFT JOIN pc ON c.customer_id = pc.customer_id
"""


def _score(position: F.Column, n: F.Column) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (position - F.lit(1)) / n)).cast("int")


def customer_rfm_segments(
    shopper: DataFrame, orders: DataFrame, as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Recency, frequency and money scores 1-5 for every buying customer.

    Scores come from each customer's position in three total orders; the
    positions are computed with range partitioning, never with a single-task
    window.
    """
    clv = customer_lifetime_value(shopper, orders).where(F.col("orders") > 0)
    base = clv.select(
        "customer_id",
        F.floor((F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("last_order")) / F.lit(MICROS_PER_DAY))
        .cast("int")
        .alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    )
    r = global_position(base, [F.desc("recency_days"), F.asc("customer_id")], "r_pos")
    f = global_position(base.select("customer_id", "frequency"), [F.asc("frequency"), F.asc("customer_id")], "f_pos")
    m = global_position(base.select("customer_id", "monetary"), [F.asc("monetary"), F.asc("customer_id")], "m_pos")
    # The number of buying customers, a single scalar, scales every score.
    n = base.count()
    joined = (
        r.join(f.select("customer_id", "f_pos"), "customer_id")
        .join(m.select("customer_id", "m_pos"), "customer_id")
        .withColumn("n", F.lit(n))
    )
    return joined.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("r_pos"), F.col("n")).alias("r_score"),
        _score(F.col("f_pos"), F.col("n")).alias("f_score"),
        _score(F.col("m_pos"), F.col("n")).alias("m_score"),
    )


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH clv AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
b AS (SELECT customer_id,
             floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last_order)) / {MICROS_PER_DAY})::INTEGER AS recency_days,
             orders AS frequency, total_spent AS monetary
      FROM clv WHERE orders > 0),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS rp,
             row_number() OVER (ORDER BY frequency, customer_id) AS fp,
             row_number() OVER (ORDER BY monetary, customer_id) AS mp,
             count(*) OVER () AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (rp - 1) / n))::INTEGER AS r_score,
       (1 + floor(5 * (fp - 1) / n))::INTEGER AS f_score,
       (1 + floor(5 * (mp - 1) / n))::INTEGER AS m_score
FROM r
"""


def signup_cohort_retention(shopper: DataFrame, orders: DataFrame) -> DataFrame:
    """For each sign-up month, the share of its customers ordering in each later month."""
    cohorts = shopper.select("customer_id", F.trunc(utc_day("created_at"), "month").alias("cohort_start")).distinct()
    sizes = cohorts.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc(utc_day("order_date"), "month").alias("order_month"))
        .distinct()
    )
    months_since = (
        (F.year("order_month") - F.year("cohort_start")) * 12 + F.month("order_month") - F.month("cohort_start")
    ).cast("int")
    active = (
        active_months.join(cohorts, "customer_id")
        .select("cohort_start", months_since.alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_start", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_start").select(
        month_label(F.col("cohort_start")).alias("cohort"),
        "months_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cs FROM shopper),
sz AS (SELECT cs, count(*) AS cohort_size FROM c GROUP BY cs),
am AS (SELECT DISTINCT customer_id, date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS om
       FROM purchase_order WHERE customer_id IS NOT NULL),
a AS (SELECT c.cs, ((year(am.om) - year(c.cs)) * 12 + month(am.om) - month(c.cs))::INTEGER AS months_since
      FROM am JOIN c ON am.customer_id = c.customer_id)
SELECT strftime(a.cs, '%Y-%m') AS cohort, a.months_since, sz.cohort_size::BIGINT AS cohort_size,
       count(*)::BIGINT AS active, (count(*) / sz.cohort_size)::DOUBLE AS retention
FROM a JOIN sz ON a.cs = sz.cs
WHERE a.months_since >= 0
GROUP BY a.cs, a.months_since, sz.cohort_size
"""


def repeat_purchase_rate(orders: DataFrame, horizons_days: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Per UTC month of customers' first orders: how many order again within each horizon.

    A customer's first and second orders are the two earliest distinct orders
    by (order time, order id). A customer repeats within ``d`` days when the
    second order exists and comes at most ``d`` days after the first. Only the
    two earliest orders of each customer are kept, and Spark applies that limit
    inside each partition before the shuffle, so a customer with a very large
    share of the orders still sends at most two rows per partition.
    """
    o = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy(F.asc("order_date"), F.asc("order_id"))
    firsts = o.withColumn("n", F.row_number().over(w)).where(F.col("n") <= F.lit(2))
    per_customer = firsts.groupBy("customer_id").agg(
        F.min(F.when(F.col("n") == 1, F.col("order_date"))).alias("first_order"),
        F.min(F.when(F.col("n") == 2, F.col("order_date"))).alias("second_order"),
    )
    gap = F.unix_micros("second_order") - F.unix_micros("first_order")
    counts = [
        F.count_if(F.col("second_order").isNotNull() & (gap <= F.lit(d * MICROS_PER_DAY))).alias(f"repeat_{d}d")
        for d in horizons_days
    ]
    grouped = per_customer.groupBy(utc_month("first_order").alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"), *counts
    )
    rates = [(F.col(f"repeat_{d}d") / F.col("customers")).cast("double").alias(f"rate_{d}d") for d in horizons_days]
    return grouped.select("cohort", "customers", *[f"repeat_{d}d" for d in horizons_days], *rates)


REPEAT_PURCHASE_RATE_SQL = f"""
WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM purchase_order WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n FROM o),
c AS (SELECT customer_id, min(order_date) FILTER (WHERE n = 1) AS f, min(order_date) FILTER (WHERE n = 2) AS s
      FROM r GROUP BY customer_id),
g AS (SELECT strftime(f AT TIME ZONE 'UTC', '%Y-%m') AS cohort, count(*)::BIGINT AS customers,
             count_if(s IS NOT NULL AND epoch_us(s) - epoch_us(f) <= 30 * {MICROS_PER_DAY})::BIGINT AS repeat_30d,
             count_if(s IS NOT NULL AND epoch_us(s) - epoch_us(f) <= 90 * {MICROS_PER_DAY})::BIGINT AS repeat_90d,
             count_if(s IS NOT NULL AND epoch_us(s) - epoch_us(f) <= 365 * {MICROS_PER_DAY})::BIGINT AS repeat_365d
      FROM c GROUP BY 1)
SELECT cohort, customers, repeat_30d, repeat_90d, repeat_365d,
       (repeat_30d / customers)::DOUBLE AS rate_30d, (repeat_90d / customers)::DOUBLE AS rate_90d,
       (repeat_365d / customers)::DOUBLE AS rate_365d
FROM g
"""


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Per UTC order month: orders whose current status is each lifecycle status, and their share.

    An order's current row is chosen as when order snapshots are merged: the
    highest-ranking valid status, then the largest total, the smallest
    customer and the latest date. Rows whose status is not one of the five
    exact values take no part. The choice is one grouped maximum per order
    with partial aggregation, so re-sent rows never meet before the shuffle.
    """
    current = merge_snapshots(orders.where(F.col("status").isin(*ORDER_STATUSES)))
    counts = current.groupBy(utc_month("order_date").alias("month"), "status").agg(F.count(F.lit(1)).alias("orders"))
    per_month = Window.partitionBy("month")
    return counts.select(
        "month",
        "status",
        "orders",
        (F.col("orders") / F.sum("orders").over(per_month)).cast("double").alias("share"),
    )


ORDER_STATUS_BY_MONTH_SQL = """
WITH v AS (SELECT * FROM purchase_order WHERE status IN ('CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')),
r AS (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY CASE status WHEN 'CREATED' THEN 0 WHEN 'PAID' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'COMPLETED' THEN 3 ELSE 4 END DESC,
                 total_amount DESC NULLS LAST, customer_id ASC NULLS LAST, order_date DESC NULLS LAST) AS n
      FROM v),
c AS (SELECT strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS month, status, count(*)::BIGINT AS orders
      FROM r WHERE n = 1 GROUP BY 1, 2)
SELECT month, status, orders, (orders / sum(orders) OVER (PARTITION BY month))::DOUBLE AS share FROM c
"""


# --- payments --------------------------------------------------------------

def payment_method_mix_by_month(payment: DataFrame) -> DataFrame:
    """Attempts, approvals and approval rate per UTC month and payment method."""
    return (
        payment.distinct()
        .groupBy(utc_month("payment_date").alias("month"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("payment_status") == F.lit("APPROVED")).alias("approved"),
        )
        .withColumn("approval_rate", (F.col("approved") / F.col("attempts")).cast("double"))
    )


PAYMENT_METHOD_MIX_BY_MONTH_SQL = """
SELECT strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month, payment_method,
       count(*)::BIGINT AS attempts, count_if(payment_status = 'APPROVED')::BIGINT AS approved,
       (count_if(payment_status = 'APPROVED') / count(*))::DOUBLE AS approval_rate
FROM (SELECT DISTINCT * FROM order_payment)
GROUP BY 1, 2
"""


MICROS_PER_HOUR_F = 3_600_000_000.0


def payment_retry_outcomes(payment: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per payment method of a rejected attempt: how often the order is later approved, and after how long.

    A rejected attempt is recovered when an approved attempt of the same
    order has a strictly later payment time; the wait is the time to the
    first such approval. Only the exact statuses APPROVED and REJECTED take
    part. The first later approval is found with a forward as-of look-up
    that splits a very busy order over several tasks.
    """
    attempts = (
        payment.where(F.col("payment_status").isin("APPROVED", "REJECTED"))
        .select("payment_id", "order_id", "payment_method", "payment_status", "payment_date")
        .distinct()
        .select(
            "order_id",
            "payment_method",
            "payment_status",
            F.unix_micros("payment_date").alias("__t"),
            F.when(F.col("payment_status") == F.lit("APPROVED"), F.unix_micros("payment_date")).alias("__approved"),
        )
    )
    nxt = next_match_time(attempts, "order_id", "__t", "__approved", "__next", partitions)
    wait = (F.col("__next") - F.col("__t")) / F.lit(MICROS_PER_HOUR_F)
    return (
        nxt.where(F.col("payment_status") == F.lit("REJECTED"))
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("rejected_attempts"),
            F.count("__next").alias("recovered"),
            F.avg(wait).alias("avg_hours_to_recovery"),
        )
        .select(
            "payment_method",
            "rejected_attempts",
            "recovered",
            (F.col("recovered") / F.col("rejected_attempts")).cast("double").alias("recovery_rate"),
            "avg_hours_to_recovery",
        )
    )


PAYMENT_RETRY_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT payment_id, order_id, payment_method, payment_status, payment_date
           FROM order_payment WHERE payment_status IN ('APPROVED', 'REJECTED')),
n AS (SELECT r.payment_method, r.payment_date AS t,
             (SELECT min(a.payment_date) FROM p a
              WHERE a.order_id = r.order_id AND a.payment_status = 'APPROVED' AND a.payment_date > r.payment_date) AS nxt
      FROM p r WHERE r.payment_status = 'REJECTED')
SELECT payment_method, count(*)::BIGINT AS rejected_attempts, count(nxt)::BIGINT AS recovered,
       (count(nxt) / count(*))::DOUBLE AS recovery_rate,
       avg((epoch_us(nxt) - epoch_us(t)) / 3600000000.0)::DOUBLE AS avg_hours_to_recovery
FROM n GROUP BY payment_method
"""


# --- revenue cube ----------------------------------------------------------

def revenue_rollup_city_category(
    shopper: DataFrame, orders: DataFrame, order_line: DataFrame, catalog: DataFrame, year: int = 2024
) -> DataFrame:
    """Item revenue for one year by city and category, with city subtotals and a grand total."""
    year_orders = orders.where(in_range("order_date", year_bounds(year))).select("order_id", "customer_id").distinct()
    per_pair = (
        order_line.join(year_orders, "order_id")
        .distinct()
        .groupBy("customer_id", "product_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    placed = per_pair.join(_cities(shopper), "customer_id").join(
        catalog.select("product_id", "category").distinct(), "product_id"
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("city_category"))
        .when(F.grouping_id() == 1, F.lit("city"))
        .otherwise(F.lit("all"))
    )
    return placed.rollup("city", "category").agg(
        level.alias("level"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    ).select("level", "city", "category", "revenue")


REVENUE_ROLLUP_CITY_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM purchase_order
           WHERE order_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
i AS (SELECT DISTINCT * FROM order_line),
s AS (SELECT customer_id, city FROM (SELECT DISTINCT * FROM shopper)),
p AS (SELECT product_id, category FROM (SELECT DISTINCT * FROM catalog_product)),
x AS (SELECT s.city, p.category, i.quantity * i.unit_price AS r
      FROM i JOIN o ON i.order_id = o.order_id JOIN s ON o.customer_id = s.customer_id JOIN p ON i.product_id = p.product_id)
SELECT CASE grouping(city, category) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, category, sum(r)::DECIMAL(38,2) AS revenue
FROM x GROUP BY ROLLUP (city, category)
"""


# --- catalog and baskets ---------------------------------------------------

def products_never_sold(catalog: DataFrame, order_line: DataFrame) -> DataFrame:
    """Catalog rows whose product appears on no order line."""
    sold = order_line.select("product_id").distinct()
    return catalog.distinct().join(sold, "product_id", "left_anti")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM catalog_product)
WHERE product_id NOT IN (SELECT product_id FROM order_line)
"""


def basket_pairs(baskets: DataFrame, chunk_size: int = 256) -> DataFrame:
    """(order_id, product_a, product_b) for every pair a < b of products in one basket.

    Every basket's pairs are needed for exact counts, but a basket's pairs grow
    with the square of its size, so one very large basket must not form them
    all in one task. Products of a basket with more than ``chunk_size`` rows are
    spread by hash over ceil(size / chunk_size) chunks; each row is offered to
    every (chunk, chunk) cell it takes part in, and the cells are joined as
    separate keys, so a cell holds about ``chunk_size`` rows a side and the
    cells of one basket run in different tasks. Ordinary baskets have one
    chunk; they are not copied and pair on the order id alone.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("__size"))
    large = sizes.where(F.col("__size") > F.lit(chunk_size))
    ordinary = baskets.join(large, "order_id", "left_anti")
    a = ordinary.select("order_id", F.col("product_id").alias("product_a"))
    b = ordinary.select("order_id", F.col("product_id").alias("product_b"))
    small_pairs = a.join(b, "order_id")

    chunks = F.ceil(F.col("__size") / F.lit(chunk_size)).cast("int")
    placed = baskets.join(large, "order_id").select(
        "order_id",
        "product_id",
        chunks.alias("__chunks"),
        F.pmod(F.xxhash64("order_id", "product_id"), chunks).cast("int").alias("__chunk"),
    )
    others = F.sequence(F.lit(0), F.col("__chunks") - F.lit(1))
    left = placed.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.col("__chunk").alias("__ca"),
        F.explode(others).alias("__cb"),
    )
    right = placed.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(others).alias("__ca"),
        F.col("__chunk").alias("__cb"),
    )
    large_pairs = left.join(right, ["order_id", "__ca", "__cb"]).select("order_id", "product_a", "product_b")
    return (
        small_pairs.unionByName(large_pairs)
        .where(F.col("product_a") < F.col("product_b"))
        .select("order_id", "product_a", "product_b")
    )


def frequently_bought_together(order_line: DataFrame, min_orders: int = 20, chunk_size: int = 256) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A pair can only be frequent if both products are, so baskets are first cut
    to products held by at least ``min_orders`` baskets; pairs are then formed
    inside each basket (see ``basket_pairs``) and counted with map-side
    partial sums.
    """
    baskets = order_line.select("order_id", "product_id").distinct()
    item_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # The number of baskets, a single scalar, enters every lift.
    n_baskets = baskets.select("order_id").distinct().count()
    frequent = item_orders.where(F.col("n") >= F.lit(min_orders)).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    pairs = (
        basket_pairs(kept, chunk_size)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= F.lit(min_orders))
    )
    na = item_orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    nb = item_orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .withColumn("b", F.lit(n_baskets))
        .select(
            "product_a",
            "product_b",
            "orders",
            "orders_a",
            "orders_b",
            (F.col("orders") / F.col("orders_a")).alias("confidence_ab"),
            (F.col("orders") / F.col("orders_b")).alias("confidence_ba"),
            (F.col("orders") * F.col("b") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH bk AS (SELECT DISTINCT order_id, product_id FROM order_line),
n AS (SELECT product_id, count(*) AS c FROM bk GROUP BY product_id),
nb AS (SELECT count(DISTINCT order_id) AS b FROM bk),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
       FROM bk x JOIN bk y ON x.order_id = y.order_id AND x.product_id < y.product_id
       GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT pr.product_a, pr.product_b, pr.orders::BIGINT AS orders, na.c::BIGINT AS orders_a, nb2.c::BIGINT AS orders_b,
       pr.orders / na.c AS confidence_ab, pr.orders / nb2.c AS confidence_ba,
       pr.orders * nb.b / (na.c * nb2.c) AS lift
FROM pr JOIN n na ON pr.product_a = na.product_id JOIN n nb2 ON pr.product_b = nb2.product_id, nb
"""


# List-price bands as (label, lower bound inclusive, upper bound exclusive); None is open.
PRICE_BANDS = (
    ("under 50", None, 50),
    ("50 to 100", 50, 100),
    ("100 to 250", 100, 250),
    ("250 to 500", 250, 500),
    ("500 and up", 500, None),
)


def _price_band(price: F.Column) -> F.Column:
    band = F.when(price.isNull() | (price < F.lit(0)), F.lit("unpriced"))
    for label, low, high in PRICE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (price >= F.lit(low))
        if high is not None:
            cond = cond & (price < F.lit(high))
        band = band.when(cond, F.lit(label))
    return band


def category_price_bands(order_line: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category and list-price band: lines, units, revenue and the share sold below list price.

    A line is discounted when its unit price is below its product's catalog
    price; lines whose product has no usable price fall in the band
    'unpriced', and lines of products missing from the catalog are left out.
    Lines are first summed per (product, unit price), so a
    best-selling product reaches the join to the catalog as a handful of rows.
    """
    per_price = (
        order_line.distinct()
        .groupBy("product_id", "unit_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    products = catalog.select("product_id", "category", "price").distinct()
    joined = per_price.join(products, "product_id")
    discounted = F.when(F.col("unit_price") < F.col("price"), F.col("lines")).otherwise(F.lit(0))
    grouped = joined.groupBy("category", _price_band(F.col("price")).alias("price_band")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum(discounted).cast("bigint").alias("discounted_lines"),
    )
    return grouped.withColumn("discounted_share", (F.col("discounted_lines") / F.col("lines")).cast("double"))


CATEGORY_PRICE_BANDS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_line),
p AS (SELECT product_id, category, price FROM (SELECT DISTINCT * FROM catalog_product)),
x AS (SELECT p.category,
             CASE WHEN p.price IS NULL OR p.price < 0 THEN 'unpriced'
                  WHEN p.price < 50 THEN 'under 50'
                  WHEN p.price < 100 THEN '50 to 100'
                  WHEN p.price < 250 THEN '100 to 250'
                  WHEN p.price < 500 THEN '250 to 500'
                  ELSE '500 and up' END AS price_band,
             i.quantity, i.quantity * i.unit_price AS r, coalesce(i.unit_price < p.price, false) AS disc
      FROM i JOIN p ON i.product_id = p.product_id)
SELECT category, price_band, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(r)::DECIMAL(38,2) AS revenue, count_if(disc)::BIGINT AS discounted_lines,
       (count_if(disc) / count(*))::DOUBLE AS discounted_share
FROM x GROUP BY 1, 2
"""


def shared_email_accounts(shopper: DataFrame) -> DataFrame:
    """Inboxes (trimmed, lower-cased emails) held by two or more accounts."""
    keyed = (
        shopper.where(F.col("email").isNotNull())
        .select(email_key(F.col("email")).alias("email_key"), "customer_id")
        .distinct()
    )
    return (
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("accounts") >= 2)
    )


SHARED_EMAIL_ACCOUNTS_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, customer_id
           FROM shopper WHERE email IS NOT NULL)
SELECT email_key, count(*)::BIGINT AS accounts, list(customer_id ORDER BY customer_id) AS customer_ids
FROM k GROUP BY email_key HAVING count(*) >= 2
"""


def top_products_per_category(order_line: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category by units."""
    units = units_per_product(order_line).where(F.col("units").isNotNull())
    w = Window.partitionBy("category").orderBy(F.desc("units"), F.asc("product_id"))
    return (
        units.join(catalog.select("product_id", "category").distinct(), "product_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("category", F.col("rank").cast("int"), "product_id", F.col("units").cast("bigint"))
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_line)
           GROUP BY product_id HAVING sum(quantity) IS NOT NULL),
p AS (SELECT product_id, category FROM (SELECT DISTINCT * FROM catalog_product)),
r AS (SELECT p.category, row_number() OVER (PARTITION BY p.category ORDER BY u.units DESC, u.product_id)::INTEGER AS rank,
             u.product_id, u.units::BIGINT AS units FROM u JOIN p ON u.product_id = p.product_id)
SELECT * FROM r WHERE rank <= 3
"""


# --- runners over an extract folder ---------------------------------------

def run_sales_by_city_by_year(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return sales_by_city_by_year(x.shopper, x.purchase_order)


def run_daily_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_summary(Extracts(spark, folder).purchase_order)


def run_monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return monthly_revenue_by_category(x.order_line, x.purchase_order, x.catalog_product)


def run_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return customer_lifetime_value(x.shopper, x.purchase_order)


def run_customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return customer_rfm_segments(x.shopper, x.purchase_order)


def run_signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return signup_cohort_retention(x.shopper, x.purchase_order)


def run_repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_rate(Extracts(spark, folder).purchase_order)


def run_order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_by_month(Extracts(spark, folder).purchase_order)


def run_payment_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return payment_retry_outcomes(Extracts(spark, folder).order_payment)


def run_payment_method_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return payment_method_mix_by_month(Extracts(spark, folder).order_payment)


def run_revenue_rollup_city_category(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return revenue_rollup_city_category(x.shopper, x.purchase_order, x.order_line, x.catalog_product)


def run_products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return products_never_sold(x.catalog_product, x.order_line)


def run_frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return frequently_bought_together(Extracts(spark, folder).order_line)


def run_category_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return category_price_bands(x.order_line, x.catalog_product)


def run_shared_email_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return shared_email_accounts(Extracts(spark, folder).shopper)


def run_top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    x = Extracts(spark, folder)
    return top_products_per_category(x.order_line, x.catalog_product)
