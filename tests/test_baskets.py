import itertools
import random
from collections import Counter, defaultdict

import pytest

from shop_helpers import assert_same_rows
from tendero.plans.baskets import product_association_rules
from tendero.session import work_dir


def plain_rules(lines, min_orders, min_share):
    """Every subset of every basket, counted."""
    baskets = defaultdict(set)
    for order_id, product_id in lines:
        baskets[order_id].add(product_id)
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    rules = []
    for items, n in counts.items():
        if len(items) > 1 and n >= min_orders and n >= min_share * len(baskets):
            for item in items:
                others = tuple(i for i in items if i != item)
                share = n / counts[others]
                rules.append((others, item, n, share, share * len(baskets) / counts[(item,)]))
    return rules


def as_rows(rules):
    return [(tuple(r[0]), *r[1:3], *(f"{v:.9g}" for v in r[3:])) for r in rules]


@pytest.mark.parametrize("min_orders, min_share", [(2, 0.0), (1, 0.05), (5, 0.0005), (1000, 0.0)])
def test_rules_equal_a_plain_count(spark, min_orders, min_share):
    """Made-up baskets of up to eight products with favourites, and repeated rows."""
    rng = random.Random(3)
    lines = [(order, min(rng.randint(1, 12), rng.randint(1, 12))) for order in range(60) for _ in range(rng.randint(1, 8))]
    rows = spark.createDataFrame(lines + lines[:50], "order_id long, product_id long")
    got = product_association_rules(rows, work_dir(spark, "rules_test"), min_orders, min_share).collect()
    assert_same_rows(as_rows(got), as_rows(plain_rules(lines, min_orders, min_share)))


def test_one_huge_basket_and_none(spark):
    """A made-up order of 20,000 products, 2,000 of which others buy too, is counted like any other."""
    huge = spark.range(20_000).selectExpr("0L as order_id", "id as product_id")
    others = spark.range(2_000).selectExpr("explode(array(id + 1, id + 5000)) as order_id", "id as product_id")
    both = spark.createDataFrame([(o, p) for o in (1, 5000, 9999) for p in (0, 7)], huge.schema)
    rules = product_association_rules(huge.union(others).union(both), work_dir(spark, "rules_test"), 3, 0.0).collect()
    assert [(r.antecedent, r.consequent, r.orders) for r in sorted(rules)] == [([0], 7, 4), ([7], 0, 4)]
    assert product_association_rules(huge.limit(0), work_dir(spark, "rules_test")).isEmpty()
