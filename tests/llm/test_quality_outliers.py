import re
from collections import Counter

from tendero.llm.quality_outliers import judge, keep_good

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def counted(text):
    """The counts of one text, word by word."""
    text = text or ""
    words = re.findall(f"[^{SPACES}]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACES}]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)


def prose(seed, n=80):
    """Made-up words whose windows do not repeat."""
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 9973:x}" for i in range(n))


ODD = [None, "", " \n\t ", "one", "a b c a b c", "a\x0bb\x0cc\rd", "é x # | <p>\nline\nline\n\nline ", "same " * 60, "x y z " * 30 + prose(3), prose(4, 5000)]


def test_counts_match_a_plain_count(spark):
    rows = [(i, "en", "s", t) for i, t in enumerate(ODD)] + [(i + 100, None, None, prose(i)) for i in range(20)]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()}
    assert len(got) == len(rows)
    for doc_id, _, _, text in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counted(text), doc_id
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_clean_rows_stay_unchanged(spark):
    # Extra columns carry names that the operator uses inside; one row is repeated.
    clean = [(i, "en", f"s{i % 2}", prose(i), 1, "x") for i in range(300)] + [(5, "en", "s1", prose(5), 1, "x")]
    junk = [(1000 + i, "en", "s0", " ".join(w + "###" for w in prose(i).split()), 1, "x") for i in range(30)]
    df = spark.createDataFrame(clean + junk, "doc_id long, lang string, source string, text string, counts int, words string")
    kept = keep_good(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect())) == sorted(clean)


def test_a_large_minority_of_junk_goes(spark):
    # Made-up junk: 35 % of one source and 40 % of the other.
    clean = [(i, "en", f"s{i % 2}", prose(i)) for i in range(600)]
    symbols = lambda i: " ".join(w + "#" * (1 + (i + k) % 4) for k, w in enumerate(prose(i).split()))
    junk = [(1000 + i, "en", "s0", symbols(i)) for i in range(162)] + [(2000 + i, "en", "s1", symbols(i)) for i in range(200)]
    df = spark.createDataFrame(clean + junk, "doc_id long, lang string, source string, text string")
    assert sorted(r.doc_id for r in keep_good(df).collect()) == [r[0] for r in clean]


def test_small_sources_are_judged_by_their_own_centre(spark):
    # Made-up tables of 99, 12 and 2 documents among small sources of prose, and one junk document in such a source.
    table = lambda i: " ".join(w + " |" * ((i + k) % 3 > 0) for k, w in enumerate(prose(i).split()))
    texts = [(f"prose{i % 20}", prose(i)) for i in range(600)] + [("tables", table(i)) for i in range(99)]
    texts += [("few", table(i)) for i in range(200, 212)] + [("two", table(300)), ("two", prose(700)), ("prose3", table(400))]
    df = spark.createDataFrame([(i, "en", *t) for i, t in enumerate(texts)], "doc_id long, lang string, source string, text string")
    assert [r.doc_id for r in judge(df).where("not kept").collect()] == [len(texts) - 1]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert judge(df).count() == 0
    assert keep_good(df).count() == 0
