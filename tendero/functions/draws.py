"""Repeatable random draws keyed by row id.

``rand(seed)`` depends on how rows are split into partitions. A draw here is
a pure function of (seed, column name, row id): the first 13 hex digits of
md5('seed:column:id') divided by 2^52, a uniform value in [0, 1). The same
table therefore comes out whatever the cluster size or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def uniform(seed: int, name: str, row_id: Column) -> Column:
    """Uniform draw in [0, 1) for one column of one row."""
    key = F.concat(F.lit(f"{seed}:{name}:"), row_id.cast("string"))
    bits = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(TWO_POW_52)


def rounded_index(u: Column, last: int) -> Column:
    """floor(u * last + 0.5): 0..last, with 0 and last at half weight."""
    return F.floor(u * F.lit(float(last)) + F.lit(0.5)).cast("int")


def pick(values: list[str], u: Column) -> Column:
    """One of ``values``; the first and last at half the weight of the others."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), rounded_index(u, len(values) - 1) + F.lit(1))


def cents_between(low_cents: int, high_cents: int, u: Column) -> Column:
    """Money uniform in [low, high] with 2 places, built from whole cents."""
    cents = F.lit(low_cents) + F.floor(u * F.lit(float(high_cents - low_cents)) + F.lit(0.5))
    return (cents.cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


def sql_uniform(seed: int, name: str, row_id: str) -> str:
    """The same draw written for DuckDB."""
    return f"(('0x' || substr(md5('{seed}:{name}:' || CAST({row_id} AS VARCHAR)), 1, 13))::BIGINT / {TWO_POW_52})"
