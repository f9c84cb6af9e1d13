"""Sets of word shingles, and how to fetch those of chosen documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.words import ASCII_LOWER, WordHashes, bounded_slices, utf8, window_hashes
from taxilake.operators.bitmaps import possibly_among


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; A-Z count as a-z.

    A text of fewer than ``size`` words has its whole word sequence as its
    only shingle, and one without words has none.
    """
    words = hashes.of((text or b"").translate(ASCII_LOWER).split())
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, size))


def _set_reader(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in bounded_slices(batches, "text"):
            sets = [shingle_set(text, size, hashes).tobytes() for text in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def shingle_sets(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """The shingle sets of ``classes`` (``node``, and ``doc_id`` of a document with this set).

    The texts are filtered by a bitmap of the ids and turned into sets before
    the semi join.  Spark would move a semi join on the ids below the bitmap
    filter, and shuffle every text.
    """
    return possibly_among(docs, classes.select(F.col("doc_id").alias("id"))).mapInArrow(
        _set_reader(size), "node binary, shingles binary").join(classes.select("node"), "node", "left_semi")
