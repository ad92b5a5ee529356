"""Token ids in flat binary files that a training job can memory-map.

Documents are put in ascending doc_id order over many shards. A shard is three plain
little-endian files: ``ids`` (unsigned integers, as narrow as the vocabulary allows),
``offsets`` (64-bit: where each document starts, and the end) and ``docs`` (64-bit
document ids). A manifest table has one row per shard. Each shard's base, the number of ids
in all shards before it, is a prefix sum over the manifest, so every document has a global
start without any file being rewritten.

Shards are written by tasks under names of their own, and the manifest lists only those of
tasks that finished, so a task that is run again leaves at worst an unlisted file.

Defined results for odd input: null and empty texts hold the end id only. Rows without an
id come first. Repeated ids stand side by side and each row has an entry. An empty table
gives an empty manifest. Extra columns are ignored.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tendero.llm.storage import stored
from tendero.llm.words import column_bytes
from tendero.session import work_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
_CACHED_WORDS = 1_000_000
# Marks that often end a word.
_MARKS = '.,;:!?#$%&*|()"'
_MANIFEST = "shard int, name string, n_docs long, n_without_id long, n_tokens long"


class WordEncoder(dict):
    """Token ids, as bytes, of texts under a tokenizer that drops white space.

    Such a tokenizer never joins anything across a space, so a text's ids are those of its
    words in turn, and each word needs to be encoded once. A full cache loses its older half.

    Most tokenizers of this kind also lower-case the text and cut it between letters and
    punctuation. Where that holds, a word shares its ids in capitals, and with and without a comma
    behind it, and a word of plain letters goes straight to the vocabulary's model.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = string.ascii_lowercase
        self.cuts_words = bool(
            normalizer
            and cutter
            and normalizer.normalize_str(string.ascii_letters) == letters * 2
            and [piece for piece, _ in cutter.pre_tokenize_str(f"{letters}{_MARKS}")] == [letters, _MARKS]
            and [piece for piece, _ in cutter.pre_tokenize_str(f"0{_MARKS}")] == ["0", _MARKS]
        )

    def _ids(self, word: bytes) -> bytes:
        if self.cuts_words:
            stem = word.rstrip(_MARKS.encode())
            if stem != word and stem[-1:].isalnum():
                return self[stem] + self[word[len(stem) :]]
            if word.isalpha():
                return np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], self.dtype).tobytes()
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        value = self._ids(word)
        if len(self) >= _CACHED_WORDS:
            for old in list(islice(self, _CACHED_WORDS // 2)):
                del self[old]
        self[word] = value
        return value

    def words(self, text: bytes) -> list[bytes]:
        """The text's words, in lower case where that leaves their ids the same."""
        return (text.lower() if self.cuts_words else text).split()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, self.words(text)))


_encoders: dict[str, WordEncoder] = {}


def shared_encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary, so that later tasks find its words cached."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _shard_writer(root: str, vocabulary: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        encoder, name = shared_encoder(vocabulary), uuid.uuid4().hex
        store.create_dir(folder)
        end, counts, ids = np.array([end_id], encoder.dtype).tobytes(), [], []
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                for text in column_bytes(batch.column("text")):
                    encoded = encoder.encode(text) + end
                    counts.append(len(encoded) // encoder.dtype.itemsize)
                    out.write(encoded)
                ids.append(batch.column("doc_id"))
        if not counts:
            store.delete_file(f"{folder}/{name}.ids")
            return
        docs = pa.chunked_array(ids, pa.int64())
        for kind, values in {
            "offsets": np.concatenate(([0], np.cumsum(counts))).astype("<u8"),
            "docs": docs.fill_null(0).to_numpy().astype("<i8"),
        }.items():
            with store.open_output_stream(f"{folder}/{name}.{kind}") as out:
                out.write(values.tobytes())
        row = [TaskContext.get().partitionId(), name, len(counts), docs.null_count, sum(counts)]
        kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = ["shard", "name", "n_docs", "n_without_id", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    return write


def write_token_files(docs: DataFrame, root: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text into shards under ``root`` and return their manifest with each base.

    ``root`` is a folder, as a path or URI, that all executors share; ``vocabulary`` is a
    tokenizer file that every executor can read, of a tokenizer that drops white space.
    """
    # The hash lets an id that very many rows share spread over several shards.
    order = [F.col("doc_id").asc_nulls_first(), F.col("h").asc()]
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("h"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    manifest = stored(ordered.mapInArrow(_shard_writer(root, vocabulary, end_id), _MANIFEST), "token_manifest")
    # One row per shard, so a single ordered window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long"))


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


@dataclass
class TokenShard:
    """One shard's documents, read from its files."""

    ids: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray

    @classmethod
    def open(cls, root: str, name: str, n_tokens: int) -> TokenShard:
        store, folder = fs.FileSystem.from_uri(root)
        size = store.get_file_info(f"{folder}/{name}.ids").size
        kinds = {"ids": f"<u{size // n_tokens}", "offsets": "<u8", "docs": "<i8"}
        return cls(**{kind: _mapped(store, f"{folder}/{name}.{kind}", dtype) for kind, dtype in kinds.items()})

    def __len__(self) -> int:
        return len(self.docs)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[int(self.offsets[i]) : int(self.offsets[i + 1])]


_ROWS = 10_000


def _shard_reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = TokenShard.open(root, row["name"], row["n_tokens"])
            for at in range(0, len(shard), _ROWS):
                places = range(at, min(at + _ROWS, len(shard)))
                starts = shard.offsets[at : places.stop].astype(np.int64)
                columns = {
                    "doc_id": pa.array(shard.docs[at : places.stop], mask=np.array(places) < row["n_without_id"]),
                    "start": pa.array(starts + row["base"]),
                    "n_tokens": pa.array(shard.offsets[at + 1 : places.stop + 1].astype(np.int64) - starts),
                    "ids_crc32": pa.array([zlib.crc32(shard[i].astype("<u4").tobytes()) for i in places], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return read


def read_token_files(manifest: DataFrame, root: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the shards' files."""
    shards = manifest.select("name", "n_without_id", "n_tokens", "base")
    return shards.repartition(max(1, manifest.count())).mapInArrow(
        _shard_reader(root), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files and list what the files hold."""
    root = work_dir(spark, "token_files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, root, vocabulary_path()), root)
