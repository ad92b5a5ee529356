import hashlib
import random
import re

from tendero.llm.repeated_spans import remove_repeats


def plain_removal(rows, width):
    """Kept words per row, by comparing every window with all earlier ones."""
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    seen, kept = set(), {}
    for i in sorted(range(len(rows)), key=lambda i: rows[i][0]):
        gone = set()
        for at in range(len(words[i]) - width + 1):
            window = tuple(words[i][at : at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        kept[rows[i][0]] = (len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
    return kept


def made_up_texts(rng, n):
    """Random texts that share passages of many lengths, also within a text and back to back."""
    prose = lambda k, size=3000: [f"w{rng.randrange(size)}" for _ in range(k)]
    passages = [prose(rng.choice([19, 20, 21, 25, 40, 120])) for _ in range(12)] + [["same"] * 45, prose(60, 2)]
    texts = [None, "", "a b", " ".join(passages[0])]
    while len(texts) < n:
        words = prose(rng.randrange(30))
        for _ in range(rng.randrange(5)):
            cut = list(rng.choice(passages))
            start = rng.randrange(len(cut))
            cut = cut[start // 3 :]
            if rng.random() < 0.3:
                cut[rng.randrange(len(cut))] = "Changed"
            words += cut + prose(rng.choice([0, 0, 1, 15]))
        texts.append("\n ".join(words))
    return texts + texts[-3:]


def test_removal_matches_a_plain_comparison(spark):
    for seed in range(2):
        rng = random.Random(seed)
        rows = [(i * 7 - 50, t) for i, t in enumerate(made_up_texts(rng, 150))]
        rng.shuffle(rows)
        df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int")
        want = plain_removal(rows, 20)
        got = remove_repeats(df).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
        assert all(r.kept_sha256 == hashlib.sha256(r.kept.encode()).hexdigest() for r in got)
        assert sum(bool(v[1]) for v in want.values()) > 50


def test_repeated_rows_and_missing_ids(spark):
    text, other = " ".join(map(str, range(30))), " ".join(map(str, range(5, 40)))
    rows = [(1, text), (1, text), (1, other), (None, text), (2, "x")]
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    # Of the two texts with id 1, one counts as the earlier.
    assert got in (
        sorted([(1, 30, 0), (1, 30, 0), (1, 35, 25), (None, 30, 30), (2, 1, 0)], key=str),
        sorted([(1, 30, 25), (1, 30, 25), (1, 35, 0), (None, 30, 30), (2, 1, 0)], key=str),
    )
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
