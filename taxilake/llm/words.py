"""Words and word-window hashes of whole texts, as numpy arrays inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, which is how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

UPPER = bytes(range(ord("A"), ord("Z") + 1))
ASCII_LOWER = bytes.maketrans(UPPER, UPPER.lower())


def bounded_slices(batches: Iterable[pa.RecordBatch], column: str,
                   max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds ``max_bytes`` of text or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, without decoding them."""
    return batch.column(column).cast(pa.binary()).to_pylist()


class WordHashes(dict):
    """64-bit hashes by word, remembered for up to ``limit`` distinct words."""

    def __init__(self, limit: int = 300_000) -> None:
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int,
                  factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash for each window of ``size`` consecutive word hashes, by its start."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, factor = words[:count].copy(), np.uint64(factor)
    for step in range(1, size):
        out *= factor
        out += words[step:step + count]
    return mix(out)
