"""Removal of passages that already stand earlier in the corpus, wherever they begin.

A window is ``WINDOW`` consecutive words. Every word that is covered by a window whose words
also start earlier (in a smaller doc_id, or earlier in the same document) is removed, so the
first copy of a passage stays and every later one goes.

Seeds are winnowed anchors: of the short word runs in a window, the one with the smallest hash.
Equal windows have equal anchors, so only windows at an anchor that occurs twice can
repeat, and consecutive windows mostly share theirs. An anchor is extended both ways over all
windows that it stands for:

1. Places with equal extended spans are copies as a whole: all but the first are removed.
2. Where an anchor has different extensions, as at the ends of a copied passage, its windows
   are compared one by one, with one place standing for each distinct extension.

Together the removed windows make up the maximal repeats of at least ``WINDOW`` words. Joins
and groups hold narrow rows of anchors. No pairs of documents are formed, and only texts with
such places are read again.

Defined results for odd input: null and empty texts have no words. Rows without an id count
as later than all others. Repeated rows are one document and get the same result each; rows that
share an id but not the text are ordered by a hash of the text. An empty table gives an empty
result. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.storage import stored
from tendero.llm.words import WordHashes, column_bytes, mixed, plain_words, window_hashes, winnowed

WINDOW = 20
# Words of an anchor. Shorter ones are fewer, but more of them repeat by chance.
ANCHOR = 6

# A document is known by its id, with a stand-in for null, and a number that tells apart texts with one id.
_DOC = ["id", "variant"]


def _anchors(window: int):
    """(doc, first window, number of windows, anchor's hash, extended span's hash) for every anchor."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            rows, columns = [], [[] for _ in range(4)]
            for row, text in enumerate(column_bytes(batch.column("text"))):
                hashes = hashed.of(plain_words(text))
                if len(hashes) < window:
                    continue
                runs, windows = window_hashes(hashes, ANCHOR), window_hashes(hashes, window, seed=1)
                chosen = winnowed(runs, window - ANCHOR + 1)
                first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                count = np.diff(np.r_[first, len(chosen)])
                # The first and the last window overlap and so cover the whole span.
                spans = mixed(mixed(windows[first]) + windows[first + count - 1] + count.astype(np.uint64))
                rows.append(np.full(len(first), row))
                for column, values in zip(columns, (first, count, runs[chosen[first]].view(np.int64), spans.view(np.int64))):
                    column.append(values)
            rows = pa.array(np.concatenate(rows) if rows else [], pa.int64())
            at, count, anchor, span = (np.concatenate(c) if c else np.empty(0, np.int64) for c in columns)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(rows),
                    "variant": batch.column("variant").take(rows),
                    "at": pa.array(at, pa.int32()),
                    "count": pa.array(count, pa.int32()),
                    "anchor": pa.array(anchor, pa.int64()),
                    "span": pa.array(span, pa.int64()),
                }
            )

    return anchors


def _windows(window: int):
    """(doc, place, hash) of each window in the documents' listed ranges."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            rows, places, found = [], [], []
            for row, (text, ranges) in enumerate(zip(column_bytes(batch.column("text")), batch.column("ranges"))):
                hashes = window_hashes(hashed.of(plain_words(text)), window, seed=1)
                at = np.concatenate([np.arange(r["at"], r["at"] + r["count"]) for r in ranges.as_py()])
                rows.append(np.full(len(at), row))
                places.append(at)
                found.append(hashes[at].view(np.int64))
            joined = [np.concatenate(c) if c else np.empty(0, np.int64) for c in (rows, places, found)]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(pa.array(joined[0])),
                    "variant": batch.column("variant").take(pa.array(joined[0])),
                    "at": pa.array(joined[1], pa.int32()),
                    "hash": pa.array(joined[2], pa.int64()),
                }
            )

    return windows


def _without_ranges(window: int):
    """Each text's words without those covered by the windows of its ranges, if it has any."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            ranges = batch.column("ranges") if "ranges" in batch.schema.names else pa.nulls(batch.num_rows)
            for text, listed in zip(column_bytes(batch.column("text")), ranges):
                words = plain_words(text)
                n_words.append(len(words))
                if listed.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for r in listed.as_py():
                        edges[r["at"]] += 1
                        edges[r["at"] + r["count"] - 1 + window] -= 1
                    stays = np.cumsum(edges[:-1]) == 0
                    words = [w for w, s in zip(words, stays.tolist()) if s]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "variant": batch.column("variant"),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return remove


_RESULT = "id long, variant int, n_words long, n_removed long, kept_sha256 string, kept string"


def _identified(docs: DataFrame) -> DataFrame:
    """(id, variant, text); the variant is zero throughout if no id occurs twice."""
    id_ = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id")
    repeated = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    variant = F.lit(0) if repeated else F.hash("text")
    return docs.select(id_, variant.alias("variant"), "text")


def _place(*more: str) -> Column:
    return F.struct(*_DOC, "at", *more)


def repeated_ranges(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, variant, ranges): the windows of each document that also start earlier."""
    # Written first, as hashing every text is most of the work and the anchors are read twice.
    anchors = texts.mapInArrow(_anchors(window), "id long, variant int, at int, count int, anchor long, span long")
    found = stored(anchors, "anchors")
    shared = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared_anchors")
    # Tables that one side of a join is made of are written first: read back from files, they
    # leave the other side free to be split where very many places share one anchor.
    places = stored(found.join(shared, "anchor", "left_semi"), "anchor_places")
    spans = stored(places.groupBy("anchor", "span").agg(F.min(_place("count")).alias("first")), "anchor_spans")
    copies = places.join(spans.select("span", "first"), "span").where(_place("count") != F.col("first"))

    contested = stored(spans.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "contested")
    ranges = (
        spans.join(contested, "anchor", "left_semi")
        .select("first.*")
        .groupBy(*_DOC)
        .agg(F.collect_list(F.struct("at", "count")).alias("ranges"))
    )
    windows = stored(
        _with_ranges(texts, ranges).mapInArrow(_windows(window), "id long, variant int, at int, hash long").distinct(),
        "contested_windows",
    )
    firsts = windows.groupBy("hash").agg(F.min(_place()).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(stored(firsts.drop("n"), "first_windows"), "hash").where(_place() != F.col("first"))

    removed = copies.select(*_DOC, "at", "count").unionByName(later.select(*_DOC, "at", F.lit(1).alias("count")))
    return removed.groupBy(*_DOC).agg(F.collect_set(F.struct("at", "count")).alias("ranges"))


def _with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The texts that have ranges, with them."""
    return texts.join(stored(ranges, "text_ranges"), _DOC)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) for every row; ``kept`` is the remaining text."""
    texts = _identified(docs)
    cut = _with_ranges(texts, repeated_ranges(texts, window)).mapInArrow(_without_ranges(window), _RESULT)
    values = ["n_removed", "kept_sha256", "kept"]
    changed = cut.dropDuplicates(_DOC).select(*_DOC, *[F.col(c).alias(f"cut_{c}") for c in values])
    whole = texts.mapInArrow(_without_ranges(window), _RESULT)
    now = lambda name: F.coalesce(f"cut_{name}", name).alias(name)
    return whole.join(changed, _DOC, "left").select(
        F.nullif("id", F.lit((1 << 63) - 1)).alias("doc_id"), "n_words", now("n_removed"), now("kept_sha256"), now("kept")
    )


def run_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from the ``documents`` table and describe what stays."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
