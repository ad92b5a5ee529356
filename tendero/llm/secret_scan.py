"""Secret scans: known key formats, and strings whose characters look random.

Three patterns find assigned passwords and tokens, cloud access keys and long hexadecimal
strings. Beyond those, every long unbroken string is read through a sliding window. The
window's Shannon entropy is kept up to date from its character counts as one character
enters and one leaves, and stretches at or above the limit of the string's character class
are reported. What is known already or
harmless (ids, the words of paths and links, placeholders) is cut out of a string first, and the rest
is judged by itself.

Defined results for odd input: null and empty texts hold no secret. Repeated rows get
the same result each, and empty tables give empty results. ``redact`` changes the text,
and ``n_chars`` where there is one, and keeps all other columns whatever their names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["assign", "access", "hex", "entropy"]
KEYWORDS = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
ASSIGN = re.compile(
    rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
LEAST_ACCESS = 20

# Unbroken strings of at least this many characters are candidates.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
ENTROPY_WINDOW = 20
# Bits per character from which a window counts as random, by the string's character class.
# Random windows average about 3.3, 4.0, 3.9 and 4.1 bits, and long words mostly stay below 3.5.
ENTROPY_LIMITS = {"hex": 3.0, "letters": 3.95, "one case and digits": 3.65, "mixed": 3.75}
CLASSES = [
    ("digits", re.compile(rb"[0-9+/_=-]+")),
    ("hex", re.compile(rb"[0-9a-f]+|[0-9A-F]+")),
    ("letters", re.compile(rb"[A-Za-z+/_=-]+")),
    ("one case and digits", re.compile(rb"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+")),
    ("mixed", re.compile(rb".+")),
]
# A part of a string, between signs, that is a word, several joined words or a short number.
# Five letters or more without a vowel are no word.
_WORD = rb"""(?:
    (?![b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{5,}(?![A-Za-z0-9]))
    (?:[A-Z]?[a-z]{2,15}(?:[A-Z][a-z]{2,15}){0,3} | [A-Z]{1,15} | [a-z] | [0-9]{1,4})
    (?![A-Za-z0-9])
)"""
# Parts of strings that look random without being secret.
HARMLESS = re.compile(
    rb"""(?x)(?<![A-Za-z0-9])(?:
    [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])  # record ids
    | """ + _WORD + rb"(?:[/_-]+" + _WORD + rb"""){2,}                   # paths and slugs
    )"""
)
# Random strings may hold a few short parts that read like words by chance.
LEAST_SLUG = 12
PLACEHOLDER = re.compile(rb"(?i)example|sample|dummy|changeme|placeholder|redacted|x{6}|0{8}|12345678|abcdefgh")
PART = re.compile(rb"[A-Za-z0-9]+")
_CANDIDATE_CHARACTERS = bytes(120 if CANDIDATE.fullmatch(bytes([c]) * 20) else 32 for c in range(256))


def _entropy_stretches(string: bytes, limit: float) -> list[tuple[int, int]]:
    """Stretches of ``string`` covered by windows with at least ``limit`` bits per character."""
    width = ENTROPY_WINDOW
    weight = [0.0] + [n * log2(n) for n in range(1, width + 1)]
    counts, total, stretches = [0] * 256, 0.0, []
    for i, entering in enumerate(string):
        n = counts[entering]
        total += weight[n + 1] - weight[n] if n < width else 0.0
        counts[entering] = n + 1
        if i >= width - 1:
            if log2(width) - total / width >= limit:
                start = i - width + 1
                if stretches and start <= stretches[-1][1]:
                    stretches[-1] = (stretches[-1][0], i + 1)
                else:
                    stretches.append((start, i + 1))
            leaving = string[i - width + 1]
            n = counts[leaving]
            total -= weight[n] - weight[n - 1]
            counts[leaving] = n - 1
    return stretches


def _harmless(string: bytes) -> list[tuple[int, int]]:
    """Spans of ``string`` that are ids, paths, slugs or placeholders."""
    spans = [m.span() for m in HARMLESS.finditer(string) if len(m[0]) >= LEAST_SLUG]
    if PLACEHOLDER.search(string):
        spans += [m.span() for m in PART.finditer(string) if PLACEHOLDER.search(m[0])]
    return spans


def _rest(start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the spans ``taken``, in order, leave of the span from ``start`` to ``end``."""
    rest = []
    for a, b in taken:
        if a > start:
            rest.append((start, min(a, end)))
        start = max(start, b)
        if start >= end:
            return rest
    return [*rest, (start, end)]


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret value) by start, in characters, ends exclusive."""
    if not text:
        return []
    # One byte per character, so that places in the bytes are places in the text.
    plain = text.encode("ascii", "replace")
    spans = []
    lowered = plain.lower()
    if any(k in lowered for k in KEYWORDS):
        for m in ASSIGN.finditer(plain):
            if len(m[2]) >= LEAST_ASSIGNED:
                spans.append(("assign", *m.span(), m.start(2)))
    # Access keys and hexadecimal strings lie within candidates too, and most texts have none.
    if b"x" * ENTROPY_WINDOW in plain.translate(_CANDIDATE_CHARACTERS):
        candidates = [m.span() for m in CANDIDATE.finditer(plain)]
        for start, end in candidates:
            for m in ACCESS.finditer(plain, start, end):
                if len(m[0]) >= LEAST_ACCESS:
                    spans.append(("access", *m.span(), m.start()))
            spans += [("hex", *m.span(), m.start()) for m in HEX.finditer(plain, start, end)]
        known, at = sorted((value, end) for _, _, end, value in spans), 0
        for start, end in candidates:
            while at < len(known) and known[at][1] <= start:
                at += 1
            taken = known[at : bisect_left(known, (end,))]
            taken += [(start + a, start + b) for a, b in _harmless(plain[start:end])]
            for a, b in _rest(start, end, sorted(taken)):
                string = plain[a:b]
                if len(string) < ENTROPY_WINDOW:
                    continue
                kind = next(name for name, pattern in CLASSES if pattern.fullmatch(string))
                if kind in ENTROPY_LIMITS:
                    spans += [("entropy", a + i, a + j, a + i) for i, j in _entropy_stretches(string, ENTROPY_LIMITS[kind])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())])
_SPANS = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("value", "long")
)


def _spans_of(texts: pa.Array) -> pa.Array:
    found = ([dict(zip(("kind", "start", "end", "value"), s)) for s in find_secrets(t.as_py())] for t in texts)
    return pa.array(found, pa.list_(_SPAN))


def without_secrets(text: str | None, mask: str) -> str | None:
    """The text with every secret value replaced by ``mask``."""
    pieces, at = [], 0
    for value, end in sorted((value, end) for _, _, end, value in find_secrets(text)):
        if value >= at:
            pieces += [text[at:value], mask]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if pieces else text


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, value) for a text column."""
    return F.arrow_udf(_spans_of, _SPANS)(text)


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced, and ``n_chars`` brought in line."""

    def masked(texts: pa.Array) -> pa.Array:
        return pa.array((without_secrets(t.as_py(), mask) for t in texts), pa.string())

    clean = docs.withColumn("text", F.arrow_udf(masked, T.StringType())("text"))
    if "n_chars" in docs.columns:
        # A changed text gets its new length. A length that was null stays null.
        clean = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
    return clean


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
