"""Best-fit packing of documents into training sequences, with conflicts.

Each sequence holds ``capacity`` tokens. A document goes to the fullest sequence it fits
into that holds no document of the same source and no other copy from its duplicate
cluster. Open sequences are ordered by the room left. Each carries one bitmap of its sources
and one of its clusters, and the search starts at the smallest room that suffices and goes on
to the next until a sequence is compatible. Longer documents are placed first.

Documents longer than a sequence are cut: full pieces fill sequences of their own, and the
last piece is packed like a document. Nothing is dropped or shortened.

Duplicate clusters are the near-duplicate components of fingerprints of the texts' tokens. Texts with the
same tokens are one cluster too, even if they differ in white space or case.

Rows are dealt at random, but repeatably, over groups of about ``GROUP_ROWS`` pieces, and each group is
packed in one task. Every group sees the same mix of sources and lengths, so the only loss
against packing everything at once is a few half-empty sequences per group.

Defined results for odd input: documents without tokens are not placed, as they have nothing
to train on. A null source or cluster never conflicts. Repeated rows are packed once each,
apart from each other if they share a cluster. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.llm.simhash_trees import linked_fingerprints, majority_bits
from tendero.llm.storage import stored
from tendero.llm.token_files import shared_encoder, vocabulary_path
from tendero.llm.words import column_bytes, mixed
from tendero.operators.components import star_edges

CAPACITY = 2048
GROUP_ROWS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = "sequence string, place int, doc_id long, first_token long, n_tokens long"


class OpenBins:
    """Bins ordered by residual room, each with the bitmaps of what it holds."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[int]] = defaultdict(list)
        # Bit r is set while some bin has exactly r tokens of room.
        self.rooms = 0
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> int:
        """Put an item into the tightest compatible bin, or a new one, and return the bin's number."""
        later = self.rooms >> size << size
        while later:
            lowest = later & -later
            room = lowest.bit_length() - 1
            bins = self.by_room[room]
            for at, number in enumerate(bins):
                if not (self.sources[number] & source or self.clusters[number] & cluster):
                    bins[at] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms ^= lowest
                    self._keep(number, room - size, source, cluster)
                    return number
            later ^= lowest
        self.sources.append(0)
        self.clusters.append(0)
        self._keep(len(self.sources) - 1, self.capacity - size, source, cluster)
        return len(self.sources) - 1

    def _keep(self, number: int, room: int, source: int, cluster: int) -> None:
        self.sources[number] |= source
        self.clusters[number] |= cluster
        if room:
            self.by_room[room].append(number)
            self.rooms |= 1 << room


def _bits(values: list) -> list[int]:
    """One bit for each value that occurs twice or more; the others, and null, conflict with nothing."""
    counts: dict = defaultdict(int)
    for v in values:
        counts[v] += 1
    shared = {v: 1 << i for i, v in enumerate(v for v, n in counts.items() if n > 1 and v is not None)}
    return [shared.get(v, 0) for v in values]


def _pack(capacity: int):
    def pack(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("n_tokens", "descending"), ("row", "ascending")])
        column = {name: rows.column(name).to_pylist() for name in ("doc_id", "first_token", "n_tokens", "group")}
        bins, held, places, numbers = OpenBins(capacity), defaultdict(int), [], []
        for size, source, cluster in zip(
            column["n_tokens"], _bits(rows.column("source").to_pylist()), _bits(rows.column("cluster").to_pylist())
        ):
            number = bins.place(size, source, cluster)
            numbers.append(f"{column['group'][0]}-{number}")
            places.append(held[number])
            held[number] += 1
        return pa.table(
            {
                "sequence": pa.array(numbers, pa.string()),
                "place": pa.array(places, pa.int32()),
                "doc_id": pa.array(column["doc_id"], pa.int64()),
                "first_token": pa.array(column["first_token"], pa.int64()),
                "n_tokens": pa.array(column["n_tokens"], pa.int64()),
            }
        )

    return pack


def pack_sequences(sizes: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document of ``sizes`` (doc_id, source, cluster, n_tokens) in a sequence.

    Returns one row per piece: its sequence, its place there, and which of the document's
    tokens it holds, from ``first_token`` on.
    """
    # A row's number is written with it, so it stays the same if a task runs again. Documents
    # without tokens are left out only afterwards, or the texts would be counted once more for it.
    numbered = sizes.select(
        "doc_id", "source", "cluster", F.col("n_tokens").cast("long").alias("total"), F.monotonically_increasing_id().alias("row")
    )
    rows = stored(numbered, "packing_sizes").where("total > 0")
    pieces = rows.select(
        "doc_id",
        "source",
        "cluster",
        "row",
        "total",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(capacity).cast("long"))).alias("first_token"),
    ).withColumn("n_tokens", F.least(F.lit(capacity), F.col("total") - F.col("first_token")))
    full = pieces.where(F.col("n_tokens") == capacity).select(
        F.concat_ws("-", F.lit("full"), "row", "first_token").alias("sequence"),
        F.lit(0).alias("place"),
        "doc_id",
        "first_token",
        "n_tokens",
    )
    groups = max(1, -(-rows.count() // group_rows))
    packed = (
        pieces.where(F.col("n_tokens") < capacity)
        .withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(_pack(capacity), _PLACES)
    )
    return full.unionByName(packed)


def shingle_hashes(tokens: np.ndarray) -> np.ndarray:
    """One hash per run of eight tokens, about four words, from a random number per token.

    Runs are doubled three times; a text too short for that keeps its longest.
    """
    for size in (1, 2, 4):
        if len(tokens) > size:
            tokens = tokens[:-size] * _STEP + tokens[size:]
    return tokens


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, source, n_tokens, tokens, bits): the text's number of tokens, their hash and the fingerprint."""

    def measure(texts: pa.Array) -> pa.Array:
        encoder = shared_encoder(vocabulary)
        numbers = mixed(np.arange(1, 1 + encoder.tokenizer.get_vocab_size(), dtype=np.uint64))
        ids, prints = [], []
        for text in column_bytes(texts):
            ids.append(encoder.encode(text))
            prints.append(majority_bits(shingle_hashes(numbers[np.frombuffer(ids[-1], encoder.dtype)])))
        sizes = pa.array([len(i) // encoder.dtype.itemsize for i in ids], pa.int64())
        hashes = np.array([xxhash.xxh3_64_intdigest(i) for i in ids], np.uint64)
        bits = np.array(prints, np.uint64)
        return pa.StructArray.from_arrays(
            [sizes, pa.array(hashes.view(np.int64)), pa.array(bits.view(np.int64))], ["n_tokens", "tokens", "bits"]
        )

    kind = T.StructType().add("n_tokens", "long").add("tokens", "long").add("bits", "long")
    return docs.select("doc_id", "source", F.arrow_udf(measure, kind)("text").alias("measured")).select("doc_id", "source", "measured.*")


def with_clusters(counts: DataFrame) -> DataFrame:
    """(doc_id, source, cluster, n_tokens) from a stored table of token counts."""
    prints = stored(counts.where("n_tokens > 0").select("bits", "tokens").distinct(), "packing_prints")
    distinct = stored(prints.select("bits").distinct(), "packing_bits")
    linked = linked_fingerprints(distinct, also=star_edges(prints, ["tokens"], "bits"))
    # Written first: a table read from files can be split against a fingerprint that many rows share.
    clusters = stored(linked.withColumnRenamed("component", "cluster"), "packing_clusters")
    return counts.join(clusters, "bits", "left").select("doc_id", "source", "cluster", "n_tokens")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, source, text) into sequences of ``capacity`` tokens."""
    counts = stored(token_counts(docs, vocabulary or vocabulary_path()), "packing_tokens")
    return pack_sequences(with_clusters(counts), capacity)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
