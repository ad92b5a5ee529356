"""WARC archives of web pages in seekable Zstandard bundles.

Each task writes one bundle. Records are grouped into frames of about ``FRAME_BYTES``, each
compressed on its own, and the bundle ends with a seek table in a frame that ordinary
Zstandard readers skip. The index, one row per record, holds the record's frame and its
offset in that frame, so a single page costs one frame to read.

Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the smallest
page_id is stored as a response. The others are revisit records that refer to it and hold no payload.

Bundles have names of their own, and the index lists only those of tasks that finished, so a
task that is run again leaves at worst an unlisted file.

Defined results for odd input: a null html is an empty payload. A page without an id is a
revisit if a page with an id has the same payload. Rows that repeat the smallest page_id are
all responses. A page without a url is named by its record id. An empty table gives an empty
index. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.storage import stored
from tendero.llm.words import column_bytes
from tendero.session import work_dir

LEAST_REVISIT = 100
FRAME_BYTES = 1 << 20

# Numbers of the Zstandard seekable format.
SKIPPABLE_FRAME = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1
_TABLE_HEAD = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")

_INDEX = "page_id long, bundle string, frame int, offset long, length long"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record with its HTTP header; a revisit keeps the header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else _record_id(page_id)[1:-1],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _record_id(refers_to)}
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items()), b"\r\n", body, b"\r\n\r\n"])


@dataclass
class Record:
    """A record as read: its WARC fields, and its HTTP fields and payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        def head(part: bytes) -> tuple[dict[str, str], bytes]:
            lines, _, rest = part.partition(b"\r\n\r\n")
            return dict(line.decode().split(": ", 1) for line in lines.split(b"\r\n")[1:]), rest

        fields, rest = head(data)
        http, payload = head(rest[: int(fields["Content-Length"])])
        return cls(fields, http, payload)


class BundleWriter:
    """Writes records into frames, and the seek table at the end."""

    def __init__(self, out):
        self.out, self.compressor = out, zstandard.ZstdCompressor(level=3)
        self.records: list[bytes] = []
        self.size = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Add a record and return its frame, its offset there and its length."""
        if self.size and self.size + len(data) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size, len(data)
        self.records.append(data)
        self.size += len(data)
        return place

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.records))
        self.out.write(frame)
        self.frames.append((len(frame), self.size))
        self.records, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(_ENTRY.pack(*sizes) for sizes in self.frames) + _FOOTER.pack(len(self.frames), 0, SEEK_TABLE_END)
        self.out.write(_TABLE_HEAD.pack(SKIPPABLE_FRAME, len(table)) + table)


class BundleReader:
    """Reads single frames through the seek table."""

    def __init__(self, file):
        self.file = file
        n_frames, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, file.size() - _FOOTER.size))
        if magic != SEEK_TABLE_END:
            raise ValueError("the bundle has no seek table")
        size = n_frames * _ENTRY.size
        table = file.read_at(size, file.size() - _FOOTER.size - size) if size else b""
        self.frames, at = [], 0
        for compressed, _ in _ENTRY.iter_unpack(table):
            self.frames.append((at, compressed))
            at += compressed

    def frame(self, number: int) -> bytes:
        at, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at))


def _writer(root: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder)
        name, writer = f"{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or BundleWriter(store.open_output_stream(f"{folder}/{name}", compression=None))
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to", "revisit")]
            places = [
                writer.add(record(page_id, url, payload, digest, refers_to, revisit, date))
                for payload, page_id, url, digest, refers_to, revisit in zip(column_bytes(batch.column("html")), *columns)
            ]
            frame, offset, length = zip(*places)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    pa.array([name] * len(places)),
                    pa.array(frame, pa.int32()),
                    pa.array(offset, pa.int64()),
                    pa.array(length, pa.int64()),
                ],
                ["page_id", "bundle", "frame", "offset", "length"],
            )
        if writer:
            writer.close()
            writer.out.close()

    return write


def write_bundles(pages: DataFrame, root: str, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into bundles under ``root`` and return their index.

    ``root`` is a folder, as a path or URI, that all executors share. ``date`` is when the pages were fetched.
    """
    fetched = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    repeated = (
        digested.where(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    # Read back from files, its true size decides whether it is broadcast, and a payload that
    # very many pages share can be split over tasks.
    judged = digested.join(stored(repeated, "warc_repeated"), "digest", "left").withColumn(
        "revisit", F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    )
    rows = judged.select("page_id", "url", "html", "digest", F.expr("if(revisit, first_id, null)").alias("refers_to"), "revisit")
    return stored(rows.mapInArrow(_writer(root, fetched), _INDEX), "warc_index")


def _reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        bundle, reader, number, frame = None, None, None, b""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    bundle, number = row["bundle"], None
                    reader = BundleReader(store.open_input_file(f"{folder}/{bundle}"))
                if row["frame"] != number:
                    number = row["frame"]
                    frame = reader.frame(number)
                found = Record.parse(frame[row["offset"] : row["offset"] + row["length"]])
                fields, revisit = found.fields, found.fields["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if not revisit and hashlib.sha256(found.payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} in {bundle} does not match its digest")
                rows.append(
                    {
                        "page_id": _page_id(fields["WARC-Record-ID"]),
                        "url": fields["WARC-Target-URI"],
                        "payload_bytes": int(found.http["Content-Length"]),
                        "payload_digest": digest,
                        "record_type": fields["WARC-Type"],
                        "refers_to": _page_id(fields.get("WARC-Refers-To")),
                        "html": None if revisit else found.payload.decode(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return read


_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("html", pa.string()),
    ]
)
_RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
)


def read_records(index: DataFrame, root: str) -> DataFrame:
    """The records that ``index`` lists, which may be any part of a written index."""
    order = ["bundle", "frame", "offset"]
    return index.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_reader(root), _RECORDS)


def run_warc_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and list the records as read back."""
    root = work_dir(spark, "warc_bundles")
    index = write_bundles(spark.read.parquet(f"{folder}/pages.parquet"), root)
    return read_records(index, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
