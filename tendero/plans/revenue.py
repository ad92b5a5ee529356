"""Revenue per month, order status, city and category, kept current as orders and lines arrive.

A batch may hold new orders, status updates, lines, or lines whose order comes later. What arrived is stored in
blocks of neighbouring order ids, so a batch looks up only the blocks that it touches. Lines whose order changed
are taken out of their old group and put into the new one, and just the groups that moved are written, with
their new sums. A reader takes the last version of each group.

Each batch writes only folders of its own. One that stopped halfway is run again with the same number and gives
the same result. To merge many batches into few files, start a new folder with ``stored_orders`` and
``stored_lines`` of the old one as batch 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.periods import utc_month
from tendero.plans.analytics import MONEY_SUM, line_revenue
from tendero.plans.loads import merge_snapshots, snapshot_precedence
from tendero.session import ensure_settings
from tendero.sources.tables import ORDER_ITEM, ORDER_STATUSES, ORDERS, conform_table, read_or_empty

GROUP = ["month", "status", "city", "category"]
#: Lines, those of them with a revenue, and the revenue. The second tells a sum of nothing from a sum of zero.
SUMS = ["lines", "priced", "revenue"]
SUMS_SCHEMA = T.StructType(
    [
        *(T.StructField(c, T.StringType()) for c in GROUP),
        T.StructField("lines", T.LongType()),
        T.StructField("priced", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)
#: Order ids in one block. Recent orders share a few blocks, as ids are given out in turn.
ORDERS_PER_BLOCK = 1_000_000


def _read(spark: SparkSession, path: str, schema: T.StructType, *parts: str) -> DataFrame:
    return read_or_empty(spark, path, T.StructType([*schema.fields, *(T.StructField(p, T.LongType()) for p in parts)]))


def _write(rows: DataFrame, path: str, batch: int, *parts: str) -> None:
    (
        rows.withColumn("batch", F.lit(batch).cast("long"))
        .hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts, "batch")
        .parquet(path)
    )


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of all batches, merged within each batch, with their ``block`` and ``batch``."""
    return _read(spark, f"{root}/orders", ORDERS.read_schema, "block", "batch")


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that arrived, once, with its ``block`` and ``batch``."""
    return _read(spark, f"{root}/lines", ORDER_ITEM.read_schema, "block", "batch")


def _last_sums(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each group's sums as the last batch, or the last one before ``before``, left them."""
    versions = _read(spark, f"{root}/revenue", SUMS_SCHEMA, "batch")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    return versions.groupBy(*GROUP).agg(F.max_by(F.struct(*SUMS), "batch").alias("s")).select(*GROUP, "s.*")


def current_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The revenue table: one row per group that has lines. Revenue is null where no line has one."""
    revenue = F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue")
    return _last_sums(spark, root).where("lines > 0").select(*GROUP, "lines", revenue)


def _order_states(orders: DataFrame, batch: int) -> DataFrame:
    """Each order's state ``now`` and the one it ``was`` in before ``batch``, null if it had none."""

    def state(best: str) -> F.Column:
        values = F.struct(utc_month(f"{best}.date").alias("month"), f"{best}.status", f"{best}.customer_id")
        return F.when(F.col(best).isNotNull(), values).alias(best)

    rows = orders.select("order_id", "batch", snapshot_precedence().alias("row"))
    best = rows.groupBy("order_id").agg(F.max("row").alias("now"), F.max(F.when(F.col("batch") < batch, F.col("row"))).alias("was"))
    return best.select("order_id", state("now"), state("was"))


def _new_lines(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row of each line that is not among the ``earlier`` ones."""
    seen = earlier.where("order_item_id is not null").select("order_item_id", F.lit(True).alias("seen"))
    rows = lines.withColumn("seen", F.lit(False)).unionByName(seen, allowMissingColumns=True)
    values = [F.first(c).alias(c) for c in lines.columns if c != "order_item_id"]
    return rows.groupBy("order_item_id").agg(*values, F.bool_or("seen").alias("seen")).where("not seen").select(*lines.columns)


def _moved_lines(orders: DataFrame, lines: DataFrame, batch: int) -> DataFrame:
    """Each line that changes groups: with ``sign`` -1 where it leaves and 1 where it now belongs.

    ``orders`` are the rows of the orders that the batch touches, ``lines`` those of their blocks.
    """
    # A line that is new was in no group before, whatever its order's state.
    was = F.when(F.col("batch") < batch, F.col("was"))
    return (
        lines.join(_order_states(orders, batch), "order_id")
        .withColumn("was", was)
        .where(~F.col("was").eqNullSafe(F.col("now")))
        .withColumn("move", F.explode(F.array(F.struct(F.col("was").alias("state"), F.lit(-1).alias("sign")), F.struct(F.col("now").alias("state"), F.lit(1).alias("sign")))))
        .where("move.state is not null")
        .select("move.state.*", "product_id", "move.sign", line_revenue().alias("revenue"))
    )


def _sum_moves(moved: DataFrame, shopper: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much each group gains or loses."""
    sums = [
        F.sum("sign").alias("lines"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.coalesce(F.sum(F.col("sign") * F.col("revenue")), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    ]
    return (
        moved.join(shopper.select("customer_id", "city").distinct(), "customer_id", "left")
        .join(catalog.select("product_id", "category").distinct(), "product_id", "left")
        .groupBy(*GROUP)
        .agg(*sums)
        .where("lines != 0 or priced != 0 or revenue != 0")
    )


def add_revenue_batch(
    orders: DataFrame,
    order_line: DataFrame,
    shopper: DataFrame,
    catalog: DataFrame,
    root: str,
    batch: int,
    orders_per_block: int = ORDERS_PER_BLOCK,
) -> DataFrame:
    """Bring the revenue table under ``root`` up to date with the rows of one batch, and return it.

    ``batch`` counts up from 0; a batch is finished before the next one starts. An order's state is that of its
    row with the highest status, as in the snapshot merge; rows with an unknown status are left out, and lines wait
    until their order has a state. Rows that arrived before, in any batch, change nothing. ``shopper`` and
    ``catalog`` are whole tables; unknown customers and products count under a null city or category.
    """
    spark = orders.sparkSession
    ensure_settings(spark)
    block = F.floor(F.col("order_id") / orders_per_block).alias("block")
    known = conform_table(orders, ORDERS).where(F.col("status").isin(*ORDER_STATUSES) & F.col("order_id").isNotNull())
    _write(merge_snapshots(known).select(*ORDERS.names, block), f"{root}/orders", batch, "block")

    given = conform_table(order_line, ORDER_ITEM).where("order_id is not null")
    _write(_new_lines(given, stored_lines(spark, root).where(F.col("batch") < batch)).select("*", block), f"{root}/lines", batch, "block")

    all_orders, all_lines = (t.where(F.col("batch") <= batch) for t in (stored_orders(spark, root), stored_lines(spark, root)))
    touched = all_orders.select("block", "order_id", "batch").union(all_lines.select("block", "order_id", "batch"))
    touched = touched.where(F.col("batch") == batch)
    # A list of folders, from which the scans below skip all others.
    blocks = [r.block for r in touched.select("block").distinct().collect()]
    in_blocks = F.col("block").isin(blocks) if blocks else F.lit(False)
    # Joined by order alone, so that orders stay where they are when their rows are merged and their lines looked up.
    moved = _moved_lines(all_orders.where(in_blocks).join(touched, "order_id", "left_semi"), all_lines.where(in_blocks), batch)

    gained = _sum_moves(moved, shopper, catalog).withColumn("moved", F.lit(True))
    sums = _last_sums(spark, root, batch).withColumn("moved", F.lit(False)).unionByName(gained).groupBy(*GROUP)
    changed = sums.agg(*(F.sum(c).cast(SUMS_SCHEMA[c].dataType).alias(c) for c in SUMS), F.bool_or("moved").alias("moved"))
    _write(changed.where("moved").drop("moved"), f"{root}/revenue", batch)
    return current_revenue(spark, root)
