"""Trigram postings for substring search.

A posting table holds one row per distinct (gram, id) where the gram is three
consecutive code points of the id's text. A text contains a needle of three
or more characters only if it holds every gram of the needle, so the ids
holding the needle's rarest grams are a superset of the answer; every
candidate is then rechecked against the needle itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def grams_of(text: str) -> list[str]:
    """Distinct grams of a needle, in order of first appearance."""
    seen: dict[str, None] = {}
    for i in range(len(text) - GRAM + 1):
        seen.setdefault(text[i : i + GRAM], None)
    return list(seen)


def build_postings(df: DataFrame, id_col: str, text: Column) -> DataFrame:
    """(gram, id) rows for every gram of ``text``; texts under three characters give none."""
    docs = df.select(F.col(id_col), text.alias("__text")).where(
        F.col("__text").isNotNull() & (F.length("__text") >= F.lit(GRAM))
    ).distinct()
    grams = F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.length("__text") - F.lit(GRAM - 1)),
            lambda i: F.substring(F.col("__text"), i, GRAM),
        )
    )
    return docs.select(F.explode(grams).alias("gram"), F.col(id_col)).distinct()


def write_postings(postings: DataFrame, path: str, id_col: str) -> None:
    """Write postings range-partitioned and sorted by gram, so a gram look-up reads few row groups.

    The id is a second range key, so a gram held by most texts spans several files.
    """
    (
        postings.repartitionByRange("gram", id_col)
        .sortWithinPartitions("gram", id_col)
        .write.mode("errorifexists")
        .parquet(path)
    )


def gram_frequencies(postings: DataFrame) -> DataFrame:
    """Number of ids per gram, used to probe a needle's rarest grams first."""
    return postings.groupBy("gram").agg(F.count(F.lit(1)).alias("ids"))


def candidate_ids(
    postings: DataFrame, frequencies: DataFrame | None, needle: str, id_col: str, probes: int = 3
) -> DataFrame | None:
    """Ids holding the rarest grams of ``needle``, or None when the needle has no gram.

    Only the needle's grams are looked up in the frequency table (at most
    ``len(needle)`` rows reach the driver). Intersecting the ``probes`` rarest
    posting lists keeps the candidate set small even when most texts share
    some grams.
    """
    grams = grams_of(needle)
    if not grams:
        return None
    chosen = grams
    if frequencies is not None and len(grams) > probes:
        counts = {r.gram: r.ids for r in frequencies.where(F.col("gram").isin(*grams)).collect()}
        chosen = sorted(grams, key=lambda g: (counts.get(g, 0), g))[:probes]
    return (
        postings.where(F.col("gram").isin(*chosen))
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("__hits"))
        .where(F.col("__hits") == F.lit(len(chosen)))
        .select(id_col)
    )


def trigram_search(
    df: DataFrame,
    postings: DataFrame,
    needle: str,
    id_col: str,
    text: Column,
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``text`` contains ``needle`` literally.

    Needles shorter than a gram fall back to a scan; otherwise the postings
    narrow the rows first and the literal check runs on the candidates only.
    """
    match = text.contains(F.lit(needle))
    ids = candidate_ids(postings, frequencies, needle, id_col)
    if ids is None:
        return df.where(match)
    return df.join(ids, id_col, "left_semi").where(match)
