"""Catalog names that are nearly the same, such as one product listed under two spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators.trigrams import GRAM
from tendero.sources.tables import Extracts

#: The longest runs of letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"

#: Sets in one part of a frequent gram, and the number of tasks that parts are dealt over.
PART_SETS = 200
TASKS = 200


def word_grams(text: Column) -> Column:
    """The distinct grams of all words of ``text`` in lower case, each padded with two spaces before and one after."""
    padded = F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    return F.array_distinct(
        F.flatten(
            F.transform(padded, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - (GRAM - 1)), lambda i: F.substring(w, i, F.lit(GRAM))))
        )
    )


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """(``id_a``, ``id_b``, ``similarity``) of all pairs of ``sets`` (``id``, ``grams``) that share enough grams.

    Similarity is the number of shared grams over that of all grams of both. Each set's grams are put in order from the
    rarest to the most frequent. Two sets that are similar enough then share one of their first few, so only sets
    that meet in such a rare gram are compared, and none is missed.
    """
    grams = sets.select("id", F.explode("grams").alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count("*").alias("n"))
    ordered = grams.join(frequency, "gram").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    # The small term keeps a product such as 0.7 x 10 from being rounded up to the next whole number.
    first = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    ordered = ordered.select("id", F.col("grams.gram").alias("grams"), F.col("grams.n").alias("n"), F.size("grams").alias("size"))
    ordered = ordered.withColumn("first", F.slice("grams", F.lit(1), first.cast("int")))
    # The sets of a frequent gram are cut into parts, and each part is compared with all of them in a task of its own.
    met = ordered.select("*", F.posexplode("first").alias("at", "gram")).withColumn("parts", F.ceil(F.col("n")[F.col("at")] / PART_SETS))
    part_of = {"a": F.pmod(F.xxhash64("id"), F.col("parts")), "b": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))}
    columns = ("id", "grams", "size", "first")
    a, b = (
        # With a given number of tasks Spark joins none of them: rows are few and small, but their pairs are many.
        met.select("gram", part_of[side].alias("part"), *(F.col(c).alias(f"{c}_{side}") for c in columns)).repartition(TASKS, "gram", "part")
        for side in "ab"
    )
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        a.join(b.hint("shuffle_hash"), ["gram", "part"])
        .where("id_a < id_b")
        .where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least - 1e-9)
        # Sets that meet in several grams are compared at the first only.
        .where(F.array_intersect("first_a", "first_b")[0] == F.col("gram"))
        .select("id_a", "id_b", (shared / (F.col("size_a") + F.col("size_b") - shared)).alias("similarity"))
        .where(F.col("similarity") >= least)
    )


def similar_product_names(catalog: DataFrame, least: float = 0.7) -> DataFrame:
    """All pairs of different names with a similarity of at least ``least``, above 0 and up to 1.

    Names are compared by the three-character pieces of their words, so case, punctuation and word order don't
    matter, and a changed letter costs little. Names with equal pieces are compared with others as one. Names without
    a letter or digit are in no pair.
    """
    names = catalog.select("name").where("name is not null").distinct().withColumn("grams", F.array_sort(word_grams(F.col("name"))))
    names = names.where(F.size("grams") > 0)
    sets = names.groupBy("grams").agg(F.min("name").alias("id"))
    members = names.join(sets, "grams").select("id", "name")
    a, b = (members.select(F.col("id").alias(f"id_{side}"), F.col("name").alias(side)) for side in "ab")
    alike = a.join(b, F.col("id_a") == F.col("id_b")).where("a < b").select("a", "b", F.lit(1.0).alias("similarity"))
    similar = similar_sets(sets, least).join(a, "id_a").join(b, "id_b").select("a", "b", "similarity")
    return alike.union(similar).select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "similarity")


def run_similar_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return similar_product_names(Extracts(spark, folder).catalog_product)


SIMILAR_PRODUCT_NAMES_SQL = r"""
WITH w AS (SELECT name, '  ' || unnest(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) || ' ' AS word
  FROM (SELECT DISTINCT name FROM catalog_product WHERE name IS NOT NULL)),
g AS (SELECT DISTINCT name, substr(word, i, 3) AS gram FROM (SELECT name, word, unnest(range(1, length(word) - 1)) AS i FROM w)),
n AS (SELECT name, count(*) AS size FROM g GROUP BY name),
s AS (SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared FROM g a JOIN g b ON a.gram = b.gram AND a.name < b.name GROUP BY ALL)
SELECT name_a, name_b, shared / (a.size + b.size - shared) AS similarity
FROM s JOIN n a ON name_a = a.name JOIN n b ON name_b = b.name
WHERE shared / (a.size + b.size - shared) >= 0.7
"""
