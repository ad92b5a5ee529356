"""Statistics kept with the catalog's tables, from which Spark plans later queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.periods import in_range, year_bounds
from tendero.plans.analytics import MONEY_SUM, line_revenue
from tendero.plans.audits import SHOP_EXTRACTS
from tendero.session import work_dir
from tendero.sources.tables import Extracts


def store_table_statistics(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Compute row counts and column statistics of catalog tables, and list what the catalog then holds.

    Running it again after a load replaces the old statistics. The table of results has one
    row per column, so it is put together from the catalog's answers.
    """
    rows = []
    for table in tables:
        name = f"`{database}`.`{table}`"
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
        # For example "12345 bytes, 200 rows".
        count = int(described["Statistics"].split(", ")[1].split()[0])
        for column in spark.table(name).columns:
            held = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE EXTENDED {name} `{column}`").collect()}
            rows.append((table, column, count, int(held["num_nulls"]), int(held["distinct_count"])))
    return spark.createDataFrame(rows, "table string, column string, rows long, nulls long, distinct_estimate long")


def run_store_table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold the five shop extracts as tables of a database of their own, and store their statistics."""
    extracts, path = Extracts(spark, folder), work_dir(spark, "catalog")
    database = f"shop_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    for name in SHOP_EXTRACTS:
        getattr(extracts, name).write.option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}")
    return store_table_statistics(spark, database, list(SHOP_EXTRACTS))


#: The tables of the category question, with the columns it needs. They are stored without repeated rows.
QUESTION_TABLES = {
    "order_line": ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    "purchase_order": ("order_id", "customer_id", "order_date"),
    "shopper": ("customer_id", "city"),
    "catalog_product": ("product_id", "category"),
}


def statistics_session(spark: SparkSession) -> SparkSession:
    """A session on the same catalog that plans joins from stored statistics, with histograms of skewed columns."""
    session = spark.newSession()
    for setting in ("cbo.enabled", "cbo.joinReorder.enabled", "statistics.histogram.enabled", "cbo.planStats.enabled"):
        session.conf.set(f"spark.sql.{setting}", "true")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def top_cities_from_catalog(
    session: SparkSession, database: str, category: str = "Electrónica", year: int = 2024, k: int = 5
) -> DataFrame:
    """Top ``k`` cities by one category's revenue in one year, from four catalog tables free of repeats.

    The joins are written in the order in which one tells them: lines, their orders, their shoppers, their
    products. In a ``statistics_session`` the stored statistics decide which is done first. Without statistics they
    are done as written.
    """
    lines, orders, shoppers, products = (session.table(f"`{database}`.`{t}`") for t in QUESTION_TABLES)
    # An order may be stored with several times of the same year.
    year_orders = orders.where(in_range("order_date", year_bounds(year))).select("order_id", "customer_id").distinct()
    return (
        lines.join(year_orders, "order_id")
        .join(shoppers, "customer_id")
        .join(products.where(F.col("category") == category), "product_id")
        .groupBy("city")
        .agg(F.sum(line_revenue()).cast(MONEY_SUM).alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"), "city")
        .limit(k)
    )


def store_question_tables(spark: SparkSession, folder: str) -> str:
    """Hold the question's four tables in a new database of their own, and return its name."""
    extracts, path = Extracts(spark, folder), work_dir(spark, "catalog")
    database = f"shop_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, columns in QUESTION_TABLES.items():
        getattr(extracts, name).select(*columns).distinct().write.option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}")
    return database


def run_plan_joins_from_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the question's tables with their statistics, and answer it in the order that those suggest."""
    database, session = store_question_tables(spark, folder), statistics_session(spark)
    store_table_statistics(session, database, list(QUESTION_TABLES))
    return top_cities_from_catalog(session, database)
