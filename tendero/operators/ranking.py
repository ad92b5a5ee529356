"""Global row positions without a single-task window.

A window with no partition key sends every row to one task. Instead the rows
are range-partitioned on the sort keys and sorted inside each partition; each
row's position is its index inside the partition plus the number of rows in
all earlier partitions. Only the per-partition counts (one row per partition)
are combined centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import checkpoint_root


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end with a unique key) for positions to be
    reproducible. The numbered rows are checkpointed to the shared checkpoint
    folder so that the counts and the rows come from the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [c for c in order]
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    numbered = numbered.checkpoint(eager=True)
    # monotonically_increasing_id = partition id << 33 + index in the partition
    numbered = numbered.withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the prefix sum runs over at most ``n`` rows.
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local") + F.lit(1)).cast("bigint"))
        .drop("__pid", "__mid", "__local", "__offset")
    )
