"""License scans: named licenses, and license texts found by diagonal voting.

Some phrases name a license outright. Beyond them, whole notices are found by their wording. Every run
of ``RUN`` words of a document that also occurs in a notice votes for the diagonal "place
in the document minus place in the notice". The votes of one copy of a notice lie on one diagonal, or on
neighbouring ones where words were added or left out, so these are merged. The merged span is
then verified: enough of the notice must be there, and little else in between. Sibling licenses share
most of their words, so where verified spans overlap, only the best notice stands there.

Everything is built from DataFrame functions. The notices are a constant of this module, so
their table is small at any input size. Of each document only the word places that match some
notice leave the first scan.

Defined results for odd input: null and empty texts have no words, no labels and score 0.
Repeated rows each get the same result. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.storage import stored

# Characters between words once A-Z are lower-cased: all ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Families of sibling licenses: what tells each one's name from the others'.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"gpl": "", "lgpl": "Lesser ", "agpl": "Affero "}

# Common license notices, and their labels. All siblings of a license are here, as each is told from the others by the best match.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    *((label, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for label, name in CREATIVE_COMMONS.items()),
    *((label, f"Licensed under {label.upper().replace('-', ' ', 1)} 4.0.") for label in CREATIVE_COMMONS),
    *((label, f"This work is licensed under the GNU {name}General Public License, version 3.") for label, name in GNU.items()),
    *(
        (label, f"you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as published by the Free Software Foundation")
        for label, name in GNU.items()
    ),
]

RUN = 3
# Diagonals at most this far apart belong to one copy of a notice.
NEIGHBOURS = 3
# Least share of the notice's word runs that must be found, and of the span's that must be the notice's.
LEAST_SCORE = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")


def _run_hash(words: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(RUN)])


def _run_places(words: str) -> Column:
    """Places at which a run of words starts."""
    n = F.size(words)
    return F.when(n >= RUN, F.sequence(F.lit(0), n - RUN)).otherwise(F.array().cast("array<int>"))


def notice_runs(spark: SparkSession) -> DataFrame:
    """(notice, label, n_runs, place, hash) for every word run of every notice."""
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, label string, text string")
    split = notices.select("notice", "label", _words(F.col("text")).alias("words"))
    places = split.select("*", F.size(_run_places("words")).alias("n_runs"), F.explode(_run_places("words")).alias("place"))
    return places.select("notice", "label", "n_runs", "place", _run_hash("words", F.col("place")).alias("hash"))


def _phrase_places(phrase: str, label: str) -> Column:
    """How often a phrase stands in ``line``, and at which words it first and last starts.

    ``line`` has a space on both sides of every word, so neighbouring phrases share none.
    """
    wanted = f" {phrase.replace(' ', '  ')} "
    line, size = F.col("line"), len(wanted)
    words_before = lambda part: ((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")
    first = F.instr(line, wanted) - 1
    last = F.length(line) - F.instr(F.reverse(line), wanted[::-1]) + 1 - size
    return F.when(
        line.contains(wanted),
        F.struct(
            F.lit(label).alias("label"),
            ((F.length(line) - F.length(F.replace(line, F.lit(wanted), F.lit("")))) / size).cast("long").alias("n"),
            words_before(F.substring(line, F.lit(1), first)).alias("first"),
            words_before(F.substring(line, F.lit(1), last)).alias("last"),
        ),
    )


def _scanned(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per document: word count, named phrases, and places of word runs that some notice has."""
    known = [r.hash for r in runs.select("hash").distinct().collect()]
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    matching = F.filter(_run_places("words"), lambda i: _run_hash("words", i).isin(known))
    lines = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" ")).alias("line"),
        F.transform(matching, lambda i: F.struct(i.alias("at"), _run_hash("words", i).alias("hash"))).alias("matches"),
    )
    phrases = F.array_compact(F.array(*[_phrase_places(p, label) for p, label in PHRASES.items()]))
    return lines.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", phrases.alias("phrases"), "matches")


def _best_of_overlapping(spans: DataFrame) -> DataFrame:
    """(row, label, score) of the spans left when each, best first, rules out those that overlap it."""
    by_place = Window.partitionBy("row").orderBy("first", "last", "notice")
    before = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    # Spans are compared within a chain of overlapping ones only, so many copies of a notice cost linear work.
    chains = spans.withColumn("starts", F.coalesce(F.col("first") > before, F.lit(True)).cast("int")).withColumn(
        "chain", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    )
    best_first = F.sort_array(F.collect_list(F.struct("score", "found", "notice", "label", "first", "last")), asc=False)
    ranked = chains.groupBy("row", "chain").agg(best_first.alias("ranked"))
    overlap = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    standing = F.aggregate(
        "ranked",
        F.slice("ranked", 1, 0),
        lambda kept, s: F.when(F.exists(kept, lambda k: overlap(k, s)), kept).otherwise(F.concat(kept, F.array(s))),
    )
    return ranked.select("row", F.inline(standing)).select("row", "label", "score")


def _verified_notices(scanned: DataFrame, runs: DataFrame) -> DataFrame:
    """(row, label, score) of the notices that stand in each document."""
    matches = scanned.select("row", F.inline("matches"))
    votes = matches.join(F.broadcast(runs), "hash").withColumn("diagonal", F.col("at") - F.col("place"))
    per_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    diagonals = votes.groupBy("row", "notice", "label", "n_runs", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(per_notice) > NEIGHBOURS, F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(per_notice))
        .groupBy("row", "notice", "label", "n_runs", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.min("first").alias("first"),
            # The last word of the last run.
            (F.max("last") + RUN - 1).alias("last"),
        )
    )
    length = F.col("last") - F.col("first") + 2 - RUN
    score = F.least(F.lit(1.0), F.col("found") / F.greatest(F.col("n_runs"), length))
    return _best_of_overlapping(merged.withColumn("score", score).where(F.col("score") >= LEAST_SCORE))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its named licenses with their places, all labels, and the best notice's score."""
    runs = notice_runs(docs.sparkSession)
    scanned = stored(_scanned(docs, runs), "license_matches")
    notices = _verified_notices(scanned, runs).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("score").alias("score"))
    values = lambda name: F.transform("phrases", lambda p: p[name])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        F.aggregate(values("n"), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min(values("first")).alias("first_word"),
        F.array_max(values("last")).alias("last_word"),
        joined(values("label")).alias("base_labels"),
        joined(F.concat(values("label"), F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in every document of the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
