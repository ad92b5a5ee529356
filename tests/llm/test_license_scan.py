import random
import re

from tendero.llm.license_scan import CREATIVE_COMMONS, LEAST_SCORE, NEIGHBOURS, NOTICES, RUN, find_licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_phrases(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    found = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def scan(spark, texts):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    return {r.doc_id: r for r in find_licenses(df).collect()}


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "License.", "mit license", "CC-BY", "cc", "by", "Apache (License)", "GNU General Public License", "é", "\n", "x9", "public"]
    texts = [None, "", "...", "mit license mit license"]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    got = scan(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_phrases(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_notices_are_found_by_their_wording(spark):
    filler = "other words stand around it "
    texts = [filler * 3 + text + " " + filler * 3 for _, text in NOTICES]
    # A word added and one changed in the middle, a mere fragment, and words in another order.
    grant = next(text for label, text in NOTICES if label == "mit" and "charge" in text)
    texts += [grant.replace("of charge", "of any charge").replace("copy", "duplicate"), "to any person obtaining a copy of", " ".join(sorted(grant.split()))]
    got = scan(spark, texts)
    for i, (label, _) in enumerate(NOTICES):
        assert label in got[i].labels.split(",") and got[i].score == 1.0, NOTICES[i]
    assert got[len(NOTICES)].labels == "mit" and 0.6 <= got[len(NOTICES)].score < 1
    assert got[len(NOTICES) + 1].labels == got[len(NOTICES) + 2].labels == ""


def test_sibling_licenses_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {gnu.format(""): "gpl", gnu.format("Lesser "): "lgpl", cc.format(""): "cc-by", cc.format("-ShareAlike"): "cc-by-sa"}
    both = f"{gnu.format('')} {cc.format('-ShareAlike')} {gnu.format('Lesser ')}"
    got = scan(spark, [*texts, both, " ".join([cc.format("")] * 500)])
    assert [got[i].labels for i in range(6)] == [*texts.values(), "cc-by-sa,gpl,lgpl", "cc-by"]


def test_every_license_gets_its_own_label_only(spark):
    cc = "Except where noted, this work is licensed under a Creative Commons {} 4.0 International License. Ask first."
    texts = {cc.format(name): label for label, name in CREATIVE_COMMONS.items()} | {f"(c) 2020 Ana. {text} All else is up to you.": label for label, text in NOTICES}
    got = scan(spark, [*texts])
    for i, (text, label) in enumerate(texts.items()):
        # A phrase like "CC BY" names its license also at the start of "CC BY-SA".
        assert set(got[i].labels.split(",")) == {label, *filter(None, got[i].base_labels.split(","))}, text


def voted(text):
    """The labels by the same rules, written plainly: merged diagonals of each notice, then the best of overlapping spans."""
    split = lambda t: re.findall("[a-z0-9]+", t.lower())
    runs = lambda words: [tuple(words[i : i + RUN]) for i in range(len(words) - RUN + 1)]
    here, spans = runs(split(text)), []
    for number, (label, notice) in enumerate(NOTICES):
        there = runs(split(notice))
        votes = sorted((at - place, at, place) for at, run in enumerate(here) for place, other in enumerate(there) if run == other)
        copies = []
        for vote in votes:
            if not copies or vote[0] - copies[-1][-1][0] > NEIGHBOURS:
                copies.append([])
            copies[-1].append(vote)
        for copy in copies:
            first, last, found = min(v[1] for v in copy), max(v[1] for v in copy), len({v[2] for v in copy})
            score = min(1.0, found / max(len(there), last - first + 1))
            if score >= LEAST_SCORE:
                spans.append((score, found, number, label, first, last + RUN - 1))
    kept = []
    for span in sorted(spans, reverse=True):
        if all(span[4] > k[5] or k[4] > span[5] for k in kept):
            kept.append(span)
    return {k[3] for k in kept}


def test_votes_equal_a_plain_count(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(150):
        words = " and also ".join(text for _, text in rng.sample(NOTICES, rng.randrange(1, 4))).split()
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(3)] = rng.choices(["other", "the", "license"], k=rng.randrange(3))
        texts.append(" ".join(words))
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        assert set(filter(None, got[i].labels.split(","))) == voted(text) | set(filter(None, got[i].base_labels.split(","))), text


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "Released under the MIT License.")] * 2 + [(None, None)], "doc_id long, text string")
    assert sorted(map(tuple, find_licenses(df).collect()), key=str) == sorted(
        [(1, 5, 1, 3, 3, "mit", "mit", 1.0)] * 2 + [(None, 0, 0, None, None, "", "", 0.0)], key=str
    )
    assert find_licenses(df.limit(0)).count() == 0
