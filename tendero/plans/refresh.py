"""Keeping stored layouts up to date by adding what a delivery brought.

A layout is stored as sorted runs: the first holds what was there when it was built, and each delivery adds
one with its own new rows, in the same order. Nothing that is already stored is read into a new file,
so a day's delivery costs a day's work however long the history is. A look-up reads the one file of each
run that can hold the key; ``layouts.refresh_layouts`` merges everything into one run again now and then.

A delivery may repeat rows that are stored already; they are found by key and left out. Each run is a folder
of its own, which only its own delivery writes. A refresh that stopped halfway is run again with the same
number and replaces just what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.plans.layouts import category_product_ids, period_of, with_order_day
from tendero.plans.search import email_trigrams, product_name_trigrams
from tendero.session import ensure_settings
from tendero.sources.tables import read_or_empty

COVERING_COLUMNS = ["product_id", "order_id", "quantity", "unit_price"]


@dataclass(frozen=True)
class Delivery:
    """New rows of each shop table, or all of them for the first build. None where a table got none."""

    shopper: DataFrame | None = None
    catalog_product: DataFrame | None = None
    purchase_order: DataFrame | None = None
    order_line: DataFrame | None = None
    order_payment: DataFrame | None = None
    order_line_dated: DataFrame | None = None


@dataclass(frozen=True)
class Layout:
    """One stored layout: the rows it takes from a table and the order they are kept in."""

    name: str
    table: str
    rows: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    #: Column by which rows that are stored already are found; None if the layout keeps repeated rows.
    key: str | None = None
    by_month: bool = False
    #: Repeated rows of a table are removed while it is written, where they meet in one range of the order.
    once: bool = False


# Exact copies of tables. They are refreshed first, as they tell which rows of a delivery are new.
COPIES = (
    Layout("write_orders_sorted_by_date", "purchase_order", lambda t: t, ("order_date", "order_id"), "order_id", once=True),
    Layout("write_lines_sorted_by_product", "order_line", lambda t: t, ("product_id", "order_item_id"), "order_item_id", once=True),
    Layout("write_payments_by_status", "order_payment", lambda t: t, ("payment_status", "order_id", "payment_id"), "payment_id", once=True),
)
# Layouts made from those new rows, or from sets of values of a table.
DERIVED = (
    Layout("write_orders_by_customer_recent", "purchase_order", lambda t: t, ("customer_id", "order_date DESC", "order_id")),
    Layout("write_orders_partitioned", "purchase_order", with_order_day, ("order_date", "order_id"), by_month=True),
    Layout("write_lines_covering_product", "order_line", lambda t: t.select(*COVERING_COLUMNS), ("product_id", "order_id")),
    Layout("write_lines_partitioned", "order_line_dated", lambda t: t, ("order_date", "order_id"), by_month=True),
    Layout("write_category_product_ids", "catalog_product", category_product_ids, ("product_id",), "product_id"),
    Layout("build_email_trigrams", "shopper", email_trigrams, ("gram", "customer_id"), "customer_id"),
    Layout("build_product_name_trigrams", "catalog_product", product_name_trigrams, ("gram", "product_id"), "product_id"),
)


def read_layout(spark: SparkSession, root: str, name: str, schema: T.StructType = T.StructType()) -> DataFrame:
    """The columns of ``schema`` of a stored layout, with the number of the ``run`` that wrote each row."""
    return read_or_empty(spark, f"{root}/{name}", T.StructType([*schema.fields, T.StructField("run", T.IntegerType())]))


def _unseen(rows: DataFrame, layout: Layout, root: str, run: int) -> DataFrame:
    """The rows that no earlier run of the layout holds. Only stored rows with the same keys are compared."""
    if run == 0:
        return rows
    stored = read_layout(rows.sparkSession, root, layout.name, rows.schema).where(F.col("run") < run)
    same = stored.join(rows.select(layout.key).distinct(), layout.key, "left_semi")
    return rows.subtract(same.select(*rows.columns))


def _write_run(rows: DataFrame, layout: Layout, root: str, run: int) -> None:
    parts, order = ["run"], [F.expr(c.removesuffix(" DESC")).desc() if c.endswith(" DESC") else F.asc(c) for c in layout.order]
    if layout.by_month:
        parts, rows = ["period", "run"], rows.withColumn("period", period_of(F.col("order_date"), None))
        order = [F.asc("period"), *order]
    laid = rows.withColumn("run", F.lit(run)).repartitionByRange(*order)
    (
        (laid.distinct() if layout.once else laid)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(f"{root}/{layout.name}")
    )


def refresh_changed_layouts(spark: SparkSession, delivery: Delivery, root: str, run: int) -> DataFrame:
    """Add a delivery's new rows to all layouts under ``root``.

    ``run`` is 0 for the first build, with the whole tables, and counts up with each delivery. Returns one row per
    layout: its ``rows`` now and how many were ``rewritten``.
    """
    ensure_settings(spark)
    for layout in COPIES:
        given = getattr(delivery, layout.table)
        if given is not None:
            _write_run(_unseen(layout.rows(given), layout, root, run), layout, root, run)
            new = read_layout(spark, root, layout.name, given.schema).where(F.col("run") == run)
            delivery = replace(delivery, **{layout.table: new.drop("run")})
    for layout in DERIVED:
        given = getattr(delivery, layout.table)
        if given is not None:
            rows = layout.rows(given)
            _write_run(_unseen(rows, layout, root, run) if layout.key else rows, layout, root, run)
    counts = []
    for layout in (*COPIES, *DERIVED):
        found = read_layout(spark, root, layout.name).agg(F.count("*"), F.count_if(F.col("run") == run)).first()
        counts.append((layout.name, *found))
    return spark.createDataFrame(counts, "layout string, rows bigint, rewritten bigint")
