"""Scores documents for quality by the votes of the most similar labelled ones.

A text is described by how it is written, not by what it is about: which kinds of characters follow
each other, and how its words repeat. Both are counted over the whole text. A bounded sample of
labelled documents fixes the weight of each count and the few directions in which they vary most (latent
semantic analysis), and gives one labelled vector per document. These vectors are small enough to go to every task
whatever the size of the corpus. There each document is compared with all of them, a block at a time,
and the nearest vote with their similarity as weight.

Defined results for odd input: null and empty texts are like no other text and score 0, and so does
every text when no usable label is given. Repeated rows each get a row. Labels other than 0 and 1 and labels of unknown
documents are ignored. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.words import column_bytes

# Labelled documents of either label that a model is fitted on, at most.
SAMPLE_PER_LABEL = 2_000
DIRECTIONS = 24
NEIGHBOURS = 7
KEEP_FROM = 0.3

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Kinds of bytes: other, a-z, A-Z, 0-9, white space, line end, non-ASCII, and each ASCII mark.
_KIND = np.zeros(256, np.uint32)
for _kind, _bytes in enumerate(
    [range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), b" \t\x0b\x0c\r", b"\n", range(128, 256), *([m] for m in _MARKS)], 1
):
    _KIND[list(_bytes)] = _kind
_KINDS = int(_KIND.max()) + 1
_SHAPES = 1 << 10
# Each word is new, seen before or the same as the last one; three in a row make one count.
_RHYTHMS = 27
_BLOCK = 500


def _rhythm(words: list[bytes]) -> np.ndarray:
    seen, last, steps = set(), None, []
    for word in words:
        steps.append(2 if word == last else 1 if word in seen else 0)
        seen.add(word)
        last = word
    steps = np.array(steps)
    return np.bincount(steps[:-2] * 9 + steps[1:-1] * 3 + steps[2:], minlength=_RHYTHMS)


def counts(text: bytes) -> np.ndarray:
    """How often each run of three kinds of characters (hashed) and of three kinds of words occurs."""
    found = np.zeros(_SHAPES + _RHYTHMS, np.float32)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    if len(kinds) > 2:
        runs = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]
        found[:_SHAPES] = np.bincount(runs * np.uint32(2654435761) >> np.uint32(22), minlength=_SHAPES)
    words = text.split()
    if len(words) > 2:
        found[_SHAPES:] = _rhythm(words)
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)


@dataclass
class QualityModel:
    """Weights of the counts, the directions they vary in, and the labelled vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(cls, found: np.ndarray, votes: np.ndarray) -> QualityModel:
        """Fit on one row of counts and one label, 0 or 1, per document."""
        weights = (np.log((1 + len(found)) / (1 + np.count_nonzero(found, axis=0))) + 1).astype(np.float32)
        model = cls(weights, np.eye(len(weights), dtype=np.float32), found[:0], votes)
        weighted = model.vectors_of(found)
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        model.directions = np.ascontiguousarray(directions[:, -DIRECTIONS:])
        model.vectors = model.vectors_of(found)
        return model

    def vectors_of(self, found: np.ndarray) -> np.ndarray:
        """Unit vectors of documents; shapes and rhythm weigh the same."""
        weighted = np.log1p(found) * self.weights
        parts = [_unit(weighted[:, :_SHAPES]), _unit(weighted[:, _SHAPES:])]
        return _unit(np.hstack(parts) @ self.directions)

    def scores(self, found: np.ndarray) -> np.ndarray:
        """The share of label 1 among each document's nearest labelled ones, by similarity."""
        if not len(self.vectors):
            return np.zeros(len(found))
        similarity = self.vectors_of(found) @ self.vectors.T
        nearest = np.argpartition(-similarity, min(NEIGHBOURS, len(self.vectors)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.take_along_axis(similarity, nearest, axis=1).clip(0).astype(float)
        total = weight.sum(axis=1)
        return np.divide((weight * self.votes[nearest]).sum(axis=1), total, out=np.zeros(len(found)), where=total > 0).clip(0, 1)


def _count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([counts(text).tobytes() for text in column_bytes(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([found, batch.column("quality")], ["counts", "quality"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit a model on up to ``per_label`` documents of either label, chosen by a hash of their id."""
    samples = [
        labels.where(F.col("quality") == label).select("doc_id", F.col("quality").cast("int")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for label in (0, 1)
    ]
    chosen = docs.select("doc_id", "text").join(F.broadcast(samples[0].unionByName(samples[1])), "doc_id")
    # A repeated id can bring several texts, so the sample is bounded once more.
    rows = chosen.select("text", "quality").limit(2 * per_label).mapInArrow(_count_texts, "counts binary, quality int").collect()
    found = np.frombuffer(b"".join(r.counts for r in rows), np.float32).reshape(len(rows), _SHAPES + _RHYTHMS)
    return QualityModel.fit(found, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted): how likely each document is of quality, from 0 to 1, and whether to keep it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.slice(at, _BLOCK)
                found = np.array([counts(text) for text in column_bytes(part.column("text"))])
                scores = pa.array(shared.value.scores(found), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back to test a model: about one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_neighbour_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the ``labels`` that are not held out and score the whole ``documents`` table."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
