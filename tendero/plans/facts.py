"""The wide sales table that reports start from: one row per order line with its context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.periods import utc_day
from tendero.functions.text import fold_label, trim_space
from tendero.plans.analytics import MONEY_SUM
from tendero.session import work_dir
from tendero.sources.tables import ORDER_STATUSES, Extracts


def uniform_spelling(rows: DataFrame, key: str, column: str) -> DataFrame:
    """(``key``, ``column``) with variants of a value replaced by the spelling that most keys carry.

    Variants differ only in case, accents and surrounding white space. Labels have few
    distinct values, so they are folded once per value and not once per row.
    """
    stored = rows.select(key, F.col(column).alias("stored")).distinct()
    values = stored.where("stored is not null").select(key, trim_space(F.col("stored")).alias("spelling")).distinct()
    carried = values.groupBy("spelling").agg(F.count("*").alias("n")).withColumn("folded", fold_label(F.col("spelling")))
    # The smallest pair has the most keys and then comes first by code point.
    chosen = carried.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best"))
    names = carried.join(chosen, "folded").select("spelling", F.col("best.spelling").alias(column))
    return stored.withColumn("spelling", trim_space(F.col("stored"))).join(names, "spelling", "left").select(key, column)


def order_states(orders: DataFrame) -> DataFrame:
    """One row per order: customer, day and status of its row with the highest status."""
    status = F.upper(trim_space(F.col("status")))
    rank = F.array_position(F.array(*map(F.lit, ORDER_STATUSES)), status)
    # Nulls are smallest in a struct, so they lose each comparison.
    state = F.struct(
        F.coalesce(rank, F.lit(0)), "order_date", -F.col("customer_id"), "customer_id", F.when(rank > 0, status).alias("status")
    )
    return orders.groupBy("order_id").agg(F.max(state).alias("s")).select(
        "order_id", "s.customer_id", utc_day("s.order_date").alias("order_day"), "s.status"
    )


def sales_facts(order_line: DataFrame, orders: DataFrame, shopper: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order line once, with its order's state, its shopper's city and its product's category."""
    return (
        order_line.dropDuplicates(["order_item_id"])
        .join(order_states(orders), "order_id", "left")
        .join(uniform_spelling(shopper, "customer_id", "city"), "customer_id", "left")
        .join(uniform_spelling(catalog, "product_id", "category"), "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "customer_id",
            "order_day",
            "status",
            "city",
            "category",
            "quantity",
            "unit_price",
            (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("revenue"),
        )
    )


SALES_FACTS_SQL = """
WITH o AS (SELECT *, upper(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s FROM purchase_order),
r AS (SELECT *, coalesce(list_position(['CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED'], s), 0) AS rank FROM o),
state AS (SELECT order_id, customer_id, (order_date AT TIME ZONE 'UTC')::DATE AS order_day, CASE WHEN rank > 0 THEN s END AS status
  FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rank DESC, order_date DESC, customer_id ASC NULLS LAST) = 1),
c AS (SELECT DISTINCT customer_id AS id, regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS v FROM shopper),
cn AS (SELECT v, count(*) AS n, strip_accents(lower(v)) AS f FROM c WHERE v IS NOT NULL GROUP BY v),
cs AS (SELECT v, first_value(v) OVER (PARTITION BY f ORDER BY n DESC, v) AS city FROM cn),
p AS (SELECT DISTINCT product_id AS id, regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS v FROM catalog_product),
pn AS (SELECT v, count(*) AS n, strip_accents(lower(v)) AS f FROM p WHERE v IS NOT NULL GROUP BY v),
ps AS (SELECT v, first_value(v) OVER (PARTITION BY f ORDER BY n DESC, v) AS category FROM pn)
SELECT l.order_item_id, l.order_id, l.product_id, state.customer_id, state.order_day, state.status, cs.city, ps.category,
       l.quantity, l.unit_price, (l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT * FROM order_line) l LEFT JOIN state ON l.order_id = state.order_id
LEFT JOIN c ON state.customer_id = c.id LEFT JOIN cs ON c.v = cs.v
LEFT JOIN p ON l.product_id = p.id LEFT JOIN ps ON p.v = ps.v
"""


def run_build_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales table and return it."""
    x, path = Extracts(spark, folder), f"{work_dir(spark, 'sales_facts')}/table"
    facts = sales_facts(x.order_line, x.purchase_order, x.shopper, x.catalog_product)
    facts.write.mode("errorifexists").parquet(path)
    return spark.read.schema(facts.schema).parquet(path)
