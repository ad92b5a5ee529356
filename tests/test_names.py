import itertools
import re

import pytest
from pyspark.sql import functions as F

from shop_helpers import assert_same_rows, check_against_sql, data_dir, rows_of_spark
from tendero.plans import names as module
from tendero.plans.names import SIMILAR_PRODUCT_NAMES_SQL, run_similar_product_names, similar_product_names


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_similar_names_equal_sql_over_all_pairs(spark, name):
    folder = data_dir(name)
    check_against_sql(run_similar_product_names(spark, folder), folder, SIMILAR_PRODUCT_NAMES_SQL)


def grams(name):
    words = re.findall(r"[^\W_]+", name.lower())
    return {f"  {w} "[i : i + 3] for w in words for i in range(len(w) + 1)}


@pytest.mark.parametrize("least", [0.1, 0.5, 0.7, 0.8, 1.0])
def test_every_pair_over_the_threshold_is_found(spark, least):
    """Made-up names: long, short, empty, equal but for case or order, and at exactly the threshold."""
    names = ["", "!?", "a", "A", "ab", "Lamp Solar 12", "solar-lamp 12", "SOLAR lamp 13", "Lamp Solar", "Lámpara Solar 12", "x" * 900, "x" * 900 + "y"]
    names += [f"Chair {a} {b}" for a, b in itertools.product(("Eco", "Eko", "Pro"), range(7, 12))]
    want = []
    for a, b in itertools.combinations(sorted(names), 2):
        both, some = grams(a) & grams(b), grams(a) | grams(b)
        if some and len(both) / len(some) >= least:
            want.append((a, b, len(both) / len(some)))
    catalog = spark.createDataFrame([(n,) for n in [*names, None, "a", "ab"]], "name string")
    got = rows_of_spark(similar_product_names(catalog, least))
    assert_same_rows(got, [(a, b, ("num", f"{s:.9g}")) for a, b, s in want])
    assert similar_product_names(catalog.limit(0), least).isEmpty()


def test_a_frequent_piece_is_compared_in_many_tasks(spark, monkeypatch):
    """Made-up sets of which all pairs are alike and meet in the same piece."""
    monkeypatch.setattr(module, "PART_SETS", 5, raising=False)
    sets = spark.createDataFrame([(f"{i:02}", ["a", "b", "c", f"{i}"]) for i in range(40)], "id string, grams array<string>")
    found = module.similar_sets(sets, 0.6).select("id_a", "id_b", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.id_a, r.id_b) for r in found) == list(itertools.combinations([f"{i:02}" for i in range(40)], 2))
    assert len({r.task for r in found}) > 3
