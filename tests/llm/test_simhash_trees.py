import random
import re

import numpy as np
import xxhash

from tendero.llm import simhash_trees
from tendero.llm.simhash_trees import Forest, components, keep_one_per_group, local_components


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", low)
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    """Smallest position reachable over pairs at most ``radius`` bits apart."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_trees_find_every_link():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(8)]
    values = list({rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) for _ in range(300)})
    shards = np.sort(np.array([i % 3 for i in range(len(values))]))
    forest = Forest(np.array(values, np.uint64), shards)
    a, b = forest.links(np.arange(len(values)), 4)
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(
        (i, j)
        for i in range(len(values))
        for j in range(len(values))
        if i != j and shards[i] == shards[j] and (values[i] ^ values[j]).bit_count() <= 4
    )
    one = np.zeros(len(values), np.int64)
    assert local_components(np.array(values, np.uint64), one, 4).tolist() == plain_components(values, 4)


def texts():
    """Made-up near copies: long texts with a few words changed, and odd rows."""
    rng = random.Random(1)
    out = [None, "", " \n", "one", "One", "one two three", "ONE two three ", "É x y z w"]
    for g in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(400)]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(400)] = "Changed"
            out.append(" ".join(copy))
    return out


def test_components_match_all_pairs(spark):
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows + rows[:2], "doc_id long, text string")
    got = sorted({(r.doc_id, r.bits & (2**64 - 1), r.component_id) for r in components(df).collect()})
    prints = [plain_fingerprint(t) for _, t in rows]
    labels = plain_components(prints, 4)
    assert got == [(d, p, rows[c][0]) for (d, _), p, c in zip(rows, prints, labels)]
    assert len(set(labels)) < len(rows) - 20


def test_one_row_of_each_group_stays(spark):
    # A repeated row, rows without an id and columns named like the operator's own.
    rows = [(7, "a b c d e", 1, "x"), (7, "a b c d e", 1, "x"), (9, "a b c d e", 2, "y"), (None, "f g h i", 3, "z"), (None, "f g h i", 3, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits int, key string")
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3]], key=str)
    assert keep_one_per_group(df.limit(0)).count() == 0


def test_different_texts_without_or_with_one_id_all_stay(spark):
    rows = [(None, "a b c d e"), (None, "f g h i j"), (None, "f g h i j"), (3, "k l m n o"), (3, "p q r s t"), (4, "p q r s t"), (None, "k l m n o")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


def test_a_large_group_has_about_one_link_per_fingerprint(spark, monkeypatch):
    """Made-up fingerprints of one large group of near copies, each up to two bits from its centre."""
    rng, centre, given = random.Random(3), 0x1234_5678_9ABC_DEF0, []
    values = sorted({centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(1500)})
    plain = simhash_trees.connected_components
    monkeypatch.setattr(simhash_trees, "connected_components", lambda ids, links: given.append(links.count()) or plain(ids, links))
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    found = simhash_trees.linked_fingerprints(prints).collect()
    assert {r.component for r in found} == {values[0]} and len(found) == len(values)
    assert given[0] < 1.5 * len(values)
