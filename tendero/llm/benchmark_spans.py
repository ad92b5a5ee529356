"""Benchmark decontamination: find every benchmark passage that stands in a document.

An item is cut into windows of ``WINDOW`` consecutive words (a shorter item is one window).
Both sides are winnowed: of the short word runs inside each window, the one with the
smallest hash is its fingerprint. The choice depends on the window's words alone, so a
window that occurs in a document always meets one of the document's fingerprints. Spark joins
the two sets, and each hit is then extended to its whole window, word by word.

Benchmark tables are small next to the corpus, but no size is assumed: Spark broadcasts a
side only if it is under its threshold. Texts are read again for the documents with a hit;
the others are represented by their fingerprints only.

Defined results for odd input: null and empty texts have no words, and such items match
nothing. Items without an id mark words but are not listed. Repeated items count once.
Repeated documents each get the same result. Empty tables give no hits or no rows. Extra
columns, whatever their names, are kept by ``drop_contaminated`` and ignored by ``find_spans``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.storage import stored
from tendero.llm.words import WordHashes, alnum_words, column_bytes, window_hashes, winnowed

WINDOW = 10


def _fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """The fingerprint of every window of ``width`` words."""
    run = (width + 1) // 2
    runs = window_hashes(hashes, run, seed=width)
    return runs[winnowed(runs, width - run + 1)].view(np.int64)


def _item_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), column_bytes(batch.column("text"))):
                words = alnum_words(text)
                width = min(window, len(words))
                if width:
                    prints = _fingerprints(hashed.of(words), width).tolist()
                    rows += [(item, width, p, b" ".join(words[i : i + width])) for i, p in enumerate(prints)]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["item_id", "width", "print", "span"]
            )

    return windows


def _document_fingerprints(widths: list[int]):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            counts, found = [], []
            for text in column_bytes(batch.column("text")):
                words = alnum_words(text)
                hashes = hashed.of(words)
                counts.append(len(words))
                found.append(np.unique(np.concatenate([np.empty(0, np.int64), *[_fingerprints(hashes, w) for w in widths]])))
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found or [[]]), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_hash"), pa.array(counts, pa.int64()), lists],
                ["id", "row_hash", "n_words", "prints"],
            )

    return prints


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the words of every document that lie in an occurrence of one of its candidate windows."""
    hashed = WordHashes()
    for batch in batches:
        hits, items = [], []
        for text, spans in zip(column_bytes(batch.column("text")), batch.column("spans")):
            words, occurring = alnum_words(text), set()
            hashes, hit = hashed.of(words), np.zeros(len(words) + 1, np.int64)
            by_width: dict[int, dict[int, tuple[bytes, list[str]]]] = {}
            for span in spans.as_py():
                window = span["span"].split(b" ")
                key = int(window_hashes(hashed.of(window), len(window))[0])
                by_width.setdefault(len(window), {})[key] = (span["span"], span["items"])
            for width, wanted in by_width.items():
                standing = window_hashes(hashes, width)
                for at in np.flatnonzero(np.isin(standing, np.array(list(wanted), np.uint64))).tolist():
                    window, of = wanted[int(standing[at])]
                    if b" ".join(words[at : at + width]) == window:
                        hit[at] += 1
                        hit[at + width] -= 1
                        occurring.update(of)
            hits.append(int(np.count_nonzero(np.cumsum(hit))))
            items.append(sorted(occurring))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_hash"), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string()))],
            ["id", "row_hash", "n_hit", "items"],
        )


# A row is known by its id, with a stand-in for null, and a hash of its id and text.
_KEY = ["id", "row_hash"]


def _keyed(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("doc_id", "text").alias("row_hash"), *columns
    )


def _search(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """(key, n_words) of every row, and (key, n_hit, items) of each distinct row with a hit."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    cut = items.mapInArrow(_item_windows(window), "item_id string, width int, print long, span binary")
    windows = stored(cut.groupBy("width", "print", "span").agg(F.collect_set("item_id").alias("items")), "benchmark_windows")
    # At most ``window`` different widths.
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    texts = _keyed(docs, "text")
    rows = stored(
        texts.mapInArrow(_document_fingerprints(widths), "id long, row_hash long, n_words long, prints array<long>"),
        "document_fingerprints",
    )
    candidates = stored(
        rows.select(*_KEY, F.explode("prints").alias("print"))
        .join(windows, "print")
        .groupBy(*_KEY)
        .agg(F.collect_set(F.struct("span", "items")).alias("spans")),
        "benchmark_candidates",
    )
    # First cut the texts down by the narrow keys, then bring the windows to what is left.
    near = texts.join(stored(candidates.select(*_KEY), "candidate_keys"), _KEY, "left_semi")
    hits = (
        near.join(candidates, _KEY)
        .mapInArrow(_extended, "id long, row_hash long, n_hit long, items array<string>")
        .where("n_hit > 0")
        .dropDuplicates(_KEY)
    )
    return rows.select(*_KEY, "n_words"), stored(hits, "benchmark_hits")


def find_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row: how many words lie in which items' windows."""
    rows, hits = _search(docs, benchmark, window)
    return rows.join(hits, _KEY, "left").select(
        F.nullif("id", F.lit(-(1 << 63))).alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no window of any item occurs, unchanged."""
    _, hits = _search(docs, benchmark, window)
    rows = _keyed(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(hits.select(*_KEY), _KEY, "left_anti").select("row.*")


def run_benchmark_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: ``documents`` against ``benchmark``."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return find_spans(read("documents"), read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
