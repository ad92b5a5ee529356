"""Benchmark suite and rewrite-equivalence report for the analytical queries.

Each query form is forced to compute in full with the ``noop`` sink (nothing
is collected and no column is pruned away), run three times warm, and its
median time kept. Row counts and times are written to a results folder
together with the machine and data size.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import platform
import statistics
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.plans import analytics as A
from tendero.plans.layouts import DATED_ORDER_ITEM, read_date_range, write_range_partitioned
from tendero.functions.periods import month_days
from tendero.session import work_dir
from tendero.sources.tables import Extracts

Form = Callable[[Extracts], DataFrame]


def _month_lines_partitioned(x: Extracts, month: str = "2024-06") -> DataFrame:
    """Dated lines of one month read through the month partition of a monthly-partitioned copy.

    The copy is a layout: it is written once per extract folder and then only read.
    """
    spark = x.spark
    path = getattr(x, "_lines_by_month", None)
    if path is None:
        path = f"{work_dir(spark, 'lines_by_month')}/lines"
        write_range_partitioned(x.order_line_dated, path, ranges=None)
        x._lines_by_month = path
    start, end = month_days(month)
    return read_date_range(spark, path, DATED_ORDER_ITEM.read_schema, start, end, ranges=None).drop("period")


def query_forms() -> list[tuple[str, str, Form]]:
    """(query, form, builder) for every query; 'b' is the second written form where one exists."""
    return [
        ("customers_by_email", "a", lambda x: A.customers_by_email(x.shopper)),
        ("orders_in_year", "a", lambda x: A.orders_in_year(x.purchase_order)),
        ("orders_in_year", "b", lambda x: A.orders_in_year(x.purchase_order, form="extract")),
        ("top_cities_for_category", "a", lambda x: A.top_cities_for_category(x.shopper, x.purchase_order, x.order_line, x.catalog_product)),
        ("sales_by_city", "a", lambda x: A.sales_by_city(x.shopper, x.purchase_order)),
        ("top_products_by_name", "a", lambda x: A.top_products_by_name(x.order_line, x.catalog_product)),
        ("top_products_by_id", "a", lambda x: A.top_products_by_id(x.order_line, x.catalog_product)),
        ("latest_orders_for_customer", "a", lambda x: A.latest_orders_for_customer(x.purchase_order)),
        ("search_products_by_name", "a", lambda x: A.search_products_by_name(x.catalog_product)),
        ("search_products_by_name", "b", lambda x: A.search_products_by_name(x.catalog_product, form="lower")),
        ("orders_on_day", "a", lambda x: A.orders_on_day(x.purchase_order)),
        ("orders_on_day", "b", lambda x: A.orders_on_day(x.purchase_order, form="extract")),
        ("payments_by_order_status", "a", lambda x: A.payments_by_order_status(x.order_payment, x.purchase_order)),
        ("revenue_by_status_in_month", "a", lambda x: A.revenue_by_status_in_month(x.purchase_order, x.order_line)),
        ("revenue_by_status_dated_lines", "a", lambda x: A.revenue_by_status_dated_lines(x.purchase_order, x.order_line_dated)),
        ("top_products_in_month", "a", lambda x: A.top_products_in_month(x.order_line_dated)),
        ("top_products_in_month", "b", lambda x: A.top_products_in_month(_month_lines_partitioned(x))),
    ]


def force(df: DataFrame) -> None:
    """Compute every row and column of ``df`` without collecting it."""
    df.write.format("noop").mode("overwrite").save()


def count_and_force(df: DataFrame) -> int:
    """The number of rows of ``df``, counted while every row and column is computed."""
    seen = Observation()
    force(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def measure_form(df_builder: Callable[[], DataFrame], repeats: int = 3) -> tuple[int, float]:
    """Row count, taken in an unmeasured warm-up, and median wall time of ``repeats`` warm runs."""
    rows = count_and_force(df_builder())
    times = []
    for _ in range(repeats):
        t0 = time.perf_counter()
        force(df_builder())
        times.append(time.perf_counter() - t0)
    return rows, statistics.median(times)


def time_form(df_builder: Callable[[], DataFrame], repeats: int = 3) -> float:
    """Median wall time of ``repeats`` warm runs (after one unmeasured warm-up)."""
    return measure_form(df_builder, repeats)[1]


def run_suite(spark: SparkSession, folder: str, results: str | None = None, repeats: int = 3) -> DataFrame:
    """Run every query form, record medians and row counts; return (query, form, rows)."""
    x = Extracts(spark, folder)
    records = []
    for query, form, build in query_forms():
        rows, seconds = measure_form(lambda: build(x), repeats)
        records.append({"query": query, "form": form, "rows": rows, "median_seconds": seconds})
    report = {
        "when": dt.datetime.now(dt.timezone.utc).isoformat(),
        "machine": {"platform": platform.platform(), "cpus": os.cpu_count(), "spark": spark.version, "master": spark.sparkContext.master},
        "data": {"folder": folder, "rows": {t: getattr(x, t).count() for t in ("shopper", "catalog_product", "purchase_order", "order_line", "order_line_dated", "order_payment")}},
        "queries": records,
    }
    results = results or work_dir(spark, "benchmark")
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("errorifexists").text(f"{results}/report")
    schema = T.StructType(
        [T.StructField("query", T.StringType()), T.StructField("form", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("median_seconds", T.DoubleType())]
    )
    spark.createDataFrame([(r["query"], r["form"], r["rows"], r["median_seconds"]) for r in records], schema).coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{results}/timings")
    return spark.createDataFrame([(r["query"], r["form"], r["rows"]) for r in records], "query string, form string, rows bigint")


def run_benchmark_suite(spark: SparkSession, folder: str) -> DataFrame:
    return run_suite(spark, folder)


# --- equivalence of the written forms ---------------------------------------

def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows; nulls compare equal."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def equivalence_pairs() -> list[tuple[str, Form, Form]]:
    return [
        ("orders_in_year", lambda x: A.orders_in_year(x.purchase_order, form="extract"), lambda x: A.orders_in_year(x.purchase_order)),
        ("top_products", lambda x: A.top_products_by_name(x.order_line, x.catalog_product), lambda x: A.top_products_by_id(x.order_line, x.catalog_product)),
        (
            "search_products",
            lambda x: A.search_products_by_name(x.catalog_product, form="ilike"),
            lambda x: A.search_products_by_name(x.catalog_product, form="lower"),
        ),
        ("orders_on_day", lambda x: A.orders_on_day(x.purchase_order, form="extract"), lambda x: A.orders_on_day(x.purchase_order)),
        (
            "revenue_by_status",
            lambda x: A.revenue_by_status_in_month(x.purchase_order, x.order_line),
            lambda x: A.revenue_by_status_dated_lines(x.purchase_order, x.order_line_dated),
        ),
        (
            "top_products_in_month",
            lambda x: A.top_products_in_month(x.order_line_dated),
            lambda x: A.top_products_in_month(_month_lines_partitioned(x)),
        ),
    ]


def rewrite_equivalence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of both forms of each tuned pair, and whether they return the same rows."""
    x = Extracts(spark, folder)
    rows = []
    for pair, fa, fb in equivalence_pairs():
        a, b = fa(x), fb(x)
        rows.append((pair, a.count(), b.count(), _same_rows(a, b)))
    return spark.createDataFrame(rows, "pair string, rows_a bigint, rows_b bigint, same_rows boolean")


def run_rewrite_equivalence_report(spark: SparkSession, folder: str) -> DataFrame:
    return rewrite_equivalence_report(spark, folder)


def timings_of(spark: SparkSession, folder: str, names: list[str] | None = None, repeats: int = 3) -> dict[str, float]:
    """Median seconds per query form, keyed 'query' or 'query:b'."""
    x = Extracts(spark, folder)
    out = {}
    for query, form, build in query_forms():
        key = query if form == "a" else f"{query}:{form}"
        if names and key not in names:
            continue
        out[key] = time_form(lambda: build(x), repeats)
    return out

