"""Word splitting and rolling word hashes for functions that run on Arrow batches.

Texts are handled as UTF-8 bytes: the separators are ASCII, so splitting bytes gives the
same words as splitting characters, and bytes are quicker to split and hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
ALNUM_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 1_000_000


def column_bytes(column: pa.Array) -> Iterator[bytes]:
    """The column's texts in UTF-8, one at a time; null gives no bytes."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


def plain_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.split()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased."""
    return text.translate(ALNUM_WORDS).split()


class WordHashes(dict):
    """64-bit hash per word. Repeated words cost one look-up; the cache is emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; none if there are fewer words.

    Runs of 1, 2, 4, 8... words are combined to the width, so wide runs cost little more than short ones.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, covered = np.full(count, seed, np.uint64), 0
    block, size, factor = hashes, 1, _STEP
    while True:
        if width & size:
            total = total * factor + block[covered : covered + count]
            covered += size
        if covered == width:
            return mixed(total)
        block = block[:-size] * factor + block[size:]
        size, factor = 2 * size, np.uint64(int(factor) ** 2 % (1 << 64))


def winnowed(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` consecutive hashes, the place of its smallest (the last of equals).

    Equal runs choose the same place relative to their start, wherever they stand.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.arange(len(runs)) + width - 1 - np.argmin(runs[:, ::-1], axis=1)
