"""SimHash near-duplicates: 64-bit fingerprints linked through sharded BK-trees.

A text's fingerprint sets each bit that more than half of its word shingles' hashes set,
so texts that share most shingles differ in few bits. Documents whose fingerprints differ
in at most ``MAX_BITS`` bits are linked, and linked documents form one component.

Only distinct fingerprints are searched, so any number of exact copies counts as one. The
bits are cut into blocks. Two fingerprints that differ in ``MAX_BITS`` bits agree on at
least two of ``MAX_BITS + 2`` blocks, so every pair of equal blocks is one shard key, and
every link lies within some shard. Each shard gets a BK-tree: a node's children are keyed
by their integer Hamming distance to it, and a search follows only the edges within
``MAX_BITS`` of its own distance. Trees are built in the task that holds the shard, as a
broadcast of all fingerprints would have no size bound. A shard reports, for every
fingerprint, one link to the first member of its local component and not each pair.

Defined results for odd input: null and empty texts have fingerprint zero and are linked
like any other. Repeated rows share a component; ``keep_one_per_group`` keeps one of them.
A null doc_id is never a component's id unless the component has no other. An empty table
gives an empty result. Extra columns, whatever their names, are kept by
``keep_one_per_group`` and ignored by ``components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.storage import stored
from tendero.llm.words import column_bytes, plain_words
from tendero.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_UPPER = bytes(range(65, 91))
_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
# Shingles whose bits are counted, and fingerprints that search the trees, at one time.
_BLOCK = 1 << 16
_SEARCHED = 1 << 10


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that more than half of the hashes set."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at : at + _BLOCK].astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(octets, axis=1, bitorder="little")
        # Up to 255 bits can be counted in a byte, which is much quicker than in wider numbers.
        whole = len(bits) // 255 * 255
        ones += bits[whole:].sum(axis=0, dtype=np.uint8)
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text."""
    words = plain_words(text.translate(_LOWER))
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([fingerprint(t) for t in column_bytes(batch.column("text"))], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(values.view(np.int64))], ["doc_id", "text_hash", "bits"]
        )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, bits) for every row, the fingerprint as a signed 64-bit integer."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(_fingerprints, "doc_id long, text_hash long, bits long")


class Forest:
    """BK-trees over 64-bit values, one per shard, built and searched level by level."""

    def __init__(self, values: np.ndarray, shards: np.ndarray):
        """``shards`` numbers each value's shard from 0; members of a shard stand together."""
        n = len(values)
        self.values, self.shards = values, shards
        self.roots = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if n else np.empty(0, np.int64)
        edges, children = [], []
        # The first of each waiting group becomes a node; the others wait below it, by distance.
        waiting, group = np.arange(n), shards.astype(np.int64)
        while len(waiting):
            first = np.r_[True, group[1:] != group[:-1]]
            parents = waiting[first][np.cumsum(first) - 1]
            waiting, parents = waiting[~first], parents[~first]
            group = parents * 65 + np.bitwise_count(values[waiting] ^ values[parents])
            order = np.argsort(group, kind="stable")
            waiting, group = waiting[order], group[order]
            heads = np.r_[True, group[1:] != group[:-1]] if len(group) else np.empty(0, bool)
            edges.append(group[heads])
            children.append(waiting[heads])
        edges = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(edges)
        # An edge is numbered 65 * parent + distance, so a node's edges stand together in order.
        self.edges = edges[order]
        self.children = np.concatenate(children)[order] if children else np.empty(0, np.int64)

    def links(self, wanted: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (wanted value, another of its shard) at most ``radius`` bits apart, by position."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        nodes = self.roots[self.shards[wanted]]
        while len(wanted):
            distance = np.bitwise_count(self.values[wanted] ^ self.values[nodes]).astype(np.int64)
            near = (distance <= radius) & (wanted != nodes)
            found.append((wanted[near], nodes[near]))
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.edges, nodes * 65 + np.minimum(distance + radius, 64), "right")
            size = high - low
            wanted = np.repeat(wanted, size)
            nodes = self.children[np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _settled(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def local_components(values: np.ndarray, shards: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the position of the first value it is linked to within its shard."""
    forest, parent = Forest(values, shards), np.arange(len(values))
    for at in range(0, len(values), _SEARCHED):
        a, b = forest.links(np.arange(at, min(at + _SEARCHED, len(values))), radius)
        while True:
            a, b = parent[a], parent[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            parent = _settled(parent)
    return parent


def _shard_links(radius: int):
    def link(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        shards = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])
        crowded = np.bincount(shards)[shards] > 1
        values, shards = values[crowded], shards[crowded]
        shards = np.cumsum(np.r_[False, shards[1:] != shards[:-1]]) if len(shards) else shards
        first = local_components(values.view(np.uint64), shards, radius)
        linked = first != np.arange(len(values))
        return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[first[linked]])], ["src", "dst"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches arrive sorted by shard; the last shard of each may go on in the next."""
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column("shard").to_numpy(zero_copy_only=False)))
            values = np.concatenate((values, batch.column("bits").to_numpy(zero_copy_only=False)))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                yield link(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield link(keys, values)

    return links


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """(shard, bits): every fingerprint once per pair of its bit blocks."""
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = lambda i: F.shiftrightunsigned("bits", cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))
    widest = max(b - a for a, b in zip(cuts, cuts[1:]))
    keys = [
        F.lit(n << (2 * widest)) + F.shiftleft(block(i), widest) + block(j)
        for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ]
    return prints.select(F.explode(F.array(*[k.cast("long") for k in keys])).alias("shard"), "bits")


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links (src, dst) that connect the same fingerprints as ``links``, about one for each.

    A fingerprint has a link in each of its shards, often to different ones. All of these, and the
    fingerprint itself, are linked to the smallest of them instead.
    """
    # One entry per shard of a fingerprint at most.
    near = links.groupBy("src").agg(F.collect_set("dst").alias("near")).withColumn("dst", F.array_min("near"))
    return near.select(F.explode(F.concat(F.array("src"), "near")).alias("src"), "dst").where("src != dst").distinct()


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, also: DataFrame | None = None) -> DataFrame:
    """(bits, component) for a table of distinct ``bits``; a component is named by one of its fingerprints.

    ``also`` holds further links (src, dst) between fingerprints, however far apart.
    """
    links = _fewer_links(
        _shards(prints, max_bits)
        .repartition("shard")
        .sortWithinPartitions("shard", "bits")
        .mapInArrow(_shard_links(max_bits), "src long, dst long")
    )
    links = stored(links if also is None else links.unionByName(also), "simhash_links")
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)
    return prints.join(linked, prints["bits"] == linked["id"], "left").select(
        *prints.columns, F.coalesce("component", "bits").alias("component")
    )


def components(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every row; the id is the component's smallest doc_id."""
    rows = stored(with_fingerprints(docs).drop("text_hash"), "simhash_bits")
    prints = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash_prints")
    grouped = linked_fingerprints(prints, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written first: a table read from files can be split against a fingerprint that many rows share.
    named = stored(grouped.join(smallest, "component").select("bits", "component_id"), "simhash_components")
    return rows.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps one row, that of its smallest doc_id.

    A row is known by its id and a hash of its text, as ids can be null or repeated.
    """
    # A null id comes last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    prints = stored(with_fingerprints(docs).groupBy("bits").agg(first), "simhash_prints")
    kept = linked_fingerprints(prints, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    # Joined and numbered by one key, so that every text is shuffled once.
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key")
    rows = docs.select(key, F.xxhash64("text").alias("text_hash"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (
        rows.join(kept.select(key, "text_hash"), ["key", "text_hash"], "left_semi")
        .withColumn("copy", F.row_number().over(Window.partitionBy("key", "text_hash").orderBy("key")))
        .where("copy = 1")
        .select("row.*")
    )


def run_simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document of the ``documents`` table."""
    found = components(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
