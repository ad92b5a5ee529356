import random
import re

from tendero.llm.benchmark_spans import drop_contaminated, find_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_spans(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        wanted = words_of(body)
        width = min(10, len(wanted))
        for i in range(len(wanted) - width + 1 if width else 0):
            for at in range(len(words) - width + 1):
                if words[at : at + width] == wanted[i : i + width]:
                    hit.update(range(at, at + width))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_rows():
    """Random words from a small vocabulary, some with passages of the items, plus odd rows."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["the", "Of", "and", "né", "to", "x1", "in", "b", "C", "zz"]) + rng.choice(["", "", ",", "."]) for _ in range(n))
    items = [(i, prose(rng.randrange(11, 40))) for i in range(12)]
    items += [(100, "only three words"), (101, ""), (102, None), (103, "Seven words make up this short item!"), (3, items[3][1])]
    docs = [(0, None), (1, ""), (2, "..."), (3, "has Only, THREE words inside"), (4, "seven words make up this short item")]
    for i in range(5, 60):
        text = prose(rng.randrange(0, 120))
        if i % 2:
            cut = words_of(rng.choice(items[:12])[1])
            start = rng.randrange(len(cut))
            text += " " + "-".join(cut[start : start + rng.randrange(5, 25)]) + " " + prose(20)
        docs.append((i, text))
    return docs, items


def test_spans_match_a_plain_search(spark):
    docs, items = made_up_rows()
    d = spark.createDataFrame(docs + docs[-1:] + [(None, docs[3][1])], "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in find_spans(d, b).collect()), key=str)
    want = [(i, *plain_spans(t, items)) for i, t in docs + docs[-1:] + [(None, docs[3][1])]]
    assert got == sorted(want, key=str)
    assert sum(1 for w in want if w[2]) > 10


def test_contaminated_rows_go(spark):
    docs, items = made_up_rows()
    d = spark.createDataFrame([(i, t, "k", 1) for i, t in docs], "doc_id long, text string, id string, n_hit int")
    b = spark.createDataFrame(items, "item_id long, text string")
    kept = drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in docs if not plain_spans(t, items)[1]]
    assert drop_contaminated(d, b.limit(0)).count() == len(docs)
    assert find_spans(d.limit(0), b).count() == 0
