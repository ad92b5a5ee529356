"""Next matching row after each row of a key: a forward as-of look-up.

For every row, the smallest match time among rows of the same key with a
strictly later time. A window over the whole key would hold a very busy key
in one task, so the rows are range-partitioned on (key, time) instead: the
sampled bounds cut a busy key into several partitions, and every row of a
later partition of that key has a later time. Each (key, partition) slice
then finds its own next match with a running minimum, and the earliest
match of all later slices of the key is carried back over a per-key series
that holds at most one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import checkpoint_root


def next_match_time(
    df: DataFrame, key: str, time_col: str, match_col: str, name: str = "next_match", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = min(``match_col``) over rows of the same ``key`` whose ``time_col`` is strictly greater.

    ``time_col`` and ``match_col`` are comparable numbers (such as epoch
    microseconds); ``match_col`` is null on rows that are not matches. Rows
    sharing one (key, time) value stay in one partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partition id is stored with the rows, so both uses below see the same slices.
    placed = df.repartitionByRange(n, key, time_col).withColumn("__slice", F.spark_partition_id()).checkpoint(eager=True)
    later_in_slice = Window.partitionBy(key, "__slice").orderBy(F.desc(time_col)).rangeBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("__local", F.min(match_col).over(later_in_slice))
    slices = placed.groupBy(key, "__slice").agg(F.min(match_col).alias("__slice_min"))
    later_slices = Window.partitionBy(key).orderBy(F.desc("__slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "__slice", F.min("__slice_min").over(later_slices).alias("__later"))
    return (
        local.join(carried, [key, "__slice"])
        .withColumn(name, F.least(F.col("__local"), F.col("__later")))
        .drop("__slice", "__local", "__later")
    )
