"""Tables that a stream adds to batch by batch, and that it can look back into.

Rows lie in folders by month and by batch. A batch only ever writes its own folders, so one
that is run again after a failure replaces exactly what it wrote before, and nothing else can be lost.
Looking back reads only the months that matter, however old they are, so streams need no
state of their own and no limit on how late a row may arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.sources.tables import read_or_empty


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches under ``path`` with their ``month`` and ``batch`` columns; no rows before the first one."""
    stored = [f for f in schema.fields if f.name != "month"]
    full = T.StructType([*stored, T.StructField("month", T.StringType()), T.StructField("batch", T.LongType())])
    return read_or_empty(spark, path, full)


def write_batch(rows: DataFrame, path: str, number: int) -> None:
    """Write one batch's folders, replacing those of an earlier try of the same batch.

    ``rows`` have a ``month``, or a ``day`` that it is taken from. Rows are gathered by month to
    write few files, but a month that is too large for one task is split.
    """
    if "month" not in rows.columns:
        rows = rows.withColumn("month", F.date_format("day", "yyyy-MM"))
    (
        rows.withColumn("batch", F.lit(number).cast("long"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch")
        .parquet(path)
    )


def days_of(rows: DataFrame) -> list[dt.date]:
    """The distinct days in ``rows``: a calendar's worth at most."""
    return [r.day for r in rows.select("day").distinct().collect()]


def on_days(rows: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The rows of some days; of a stored table only those months' folders are read."""
    days = sorted(days)
    if not days:
        return rows.where(F.lit(False))
    months = sorted({f"{day:%Y-%m}" for day in days})
    return rows.where(F.col("month").isin(months) & F.col("day").isin(days))


def add_unseen(rows: DataFrame, path: str, schema: T.StructType, number: int) -> None:
    """Add the distinct rows of a batch that no earlier batch held. ``rows`` have a ``day``."""
    earlier = on_days(read_batches(rows.sparkSession, path, schema).where(F.col("batch") < number), days_of(rows))
    write_batch(rows.select(*schema.names).subtract(earlier.select(*schema.names)), path, number)


def publish_complete_days(
    seen: DataFrame, path: str, schema: T.StructType, number: int, settle_days: int | None, count
) -> None:
    """Publish ``count(rows)`` for each day that is complete and changed since it was last published.

    A day is complete once a row at least ``settle_days`` younger has arrived; None means that
    everything has arrived. Later rows of a published day count too, and publish it again.
    Batch ``n`` publishes as version 2n, and closing the stream after it as 2n + 1.
    """
    version = 2 * number + (settle_days is None)
    changed = {r.day: r.last for r in seen.groupBy("day").agg(F.max("batch").alias("last")).collect()}
    old = read_batches(seen.sparkSession, path, schema).where(F.col("batch") < version)
    published = {r.day: r.last for r in old.groupBy("day").agg(F.max("batch").alias("last")).collect()}
    newest = max(changed, default=None)
    due = [
        day
        for day, last in changed.items()
        if 2 * last > published.get(day, -1) and (settle_days is None or (newest - day).days >= settle_days)
    ]
    if due:
        write_batch(count(on_days(seen, due)), path, version)


def latest_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Each day as last published."""
    rows = read_batches(spark, path, schema)
    latest = rows.groupBy("day").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["day", "batch"], "left_semi").select(*schema.names)
