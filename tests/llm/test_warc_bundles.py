import hashlib
import io

import pyarrow as pa
import zstandard

from tendero.llm import warc_bundles
from tendero.llm.warc_bundles import BundleReader, BundleWriter, read_records, write_bundles
from tendero.session import work_dir

BIG = "<p>" + "é long page " * 20


def test_frames_are_read_alone_and_the_whole_is_plain_zstandard(monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 100)
    records = [bytes([65 + i]) * (i * 17 % 130 + 1) for i in range(40)]
    out = io.BytesIO()
    writer = BundleWriter(out)
    places = [writer.add(r) for r in records]
    writer.close()
    reader = BundleReader(pa.BufferReader(out.getvalue()))
    assert len(reader.frames) > 10
    assert [reader.frame(f)[a : a + n] for f, a, n in places] == records
    whole = zstandard.ZstdDecompressor().stream_reader(out.getvalue(), read_across_frames=True).read()
    assert whole == b"".join(records)


def test_round_trip(spark):
    # Made-up pages: equal payloads, short equal ones, repeated rows, missing ids, urls and texts.
    rows = [(5, "http://a/ü?x=1 2\r\nWARC-Type: x", BIG), (2, "b", BIG), (9, None, BIG), (None, "c", BIG), (2, "b", BIG)]
    rows += [(11, "d", "short"), (12, "e", "short"), (13, "f", None), (14, "g", ""), (15, "h", "WARC/1.1\r\n\r\n" * 20)]
    rows += [(i, "u", f"{i} " * (i * 50)) for i in range(20, 60)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    root = work_dir(spark, "warc_test")
    index = write_bundles(df, root)
    got = read_records(index, root).collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == BIG and page_id != 2
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None, None if revisit else html or ""))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in got), key=str) == sorted(want, key=str)
    one = read_records(index.where("page_id = 33"), root).collect()
    assert [(r.page_id, r.html) for r in one] == [(33, "33 " * 1650)]
    assert read_records(write_bundles(df.limit(0), root), root).count() == 0
