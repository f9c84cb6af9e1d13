"""Finds benchmark questions and answers inside documents.

An index holds hashes of pieces of all benchmark items.  Any window of 13 item
words holds a whole aligned block of 7, so each item word is needed only once;
a block found in a text is compared with its item for 6 more words on either
side, which finds every run of 13 equal words.  Normalising keeps every byte in
its place, so runs map straight back to positions in the original text.

A benchmark too large for one index is looked for part by part; each pass adds
its hit words and items to those of the passes before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.rows import held, released
from taxilake.llm.staging import staged
from taxilake.llm.words import ASCII_LOWER, WordHashes, bounded_slices, utf8, window_hashes

#: Keeps 0-9, a-z and all beyond ASCII; A-Z become a-z, the rest spaces.
NORMAL = bytes(ASCII_LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Pairs of a piece of text and an equal piece of an item that are compared at once.
MOST_PAIRS = 1_000_000
Item = tuple[int | None, str | None]


def joined_words(texts: Iterable[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, and where each text begins and the last ends."""
    words = [hashes.of(text.translate(NORMAL).split()) for text in texts]
    return (np.concatenate([np.empty(0, np.uint64), *words]),
            np.cumsum([0, *map(len, words)], dtype=np.int64))


class ItemIndex:
    """Occurrences of item windows in texts."""

    def __init__(self, items: list[Item], window: int) -> None:
        self.window, self.block = window, (window + 1) // 2
        self.ids = [i for i, _ in items]
        self.words, self.begins = joined_words(((text or "").encode() for _, text in items), WordHashes())
        pieces: dict[int, list[np.ndarray]] = {}
        for begin, end in zip(self.begins[:-1].tolist(), self.begins[1:].tolist()):
            if 0 < end - begin < window:
                pieces.setdefault(end - begin, []).append(np.array([begin]))
            elif end > begin:
                pieces.setdefault(self.block, []).append(np.arange(begin, end - self.block + 1, self.block))
        #: By number of words: sorted hashes, their places in ``words``, and marks of the hashes' first bits.
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size, places in pieces.items():
            at = np.concatenate(places)
            keys = window_hashes(self.words, size)[at]
            order = np.argsort(keys, kind="stable")
            marks = np.zeros(1 << max(16, int(len(keys)).bit_length() + 3), bool)
            marks[self._first_bits(keys, marks)] = True
            self.pieces[size] = keys[order], at[order], marks

    @staticmethod
    def _first_bits(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(marks).bit_length())).astype(np.int64)

    def find(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, dict[int, set[int]]]:
        """A flag for each hit word of the joined texts, and the items' numbers by text."""
        edges, found = np.zeros(len(words) + 1, np.int64), {}
        for size, (keys, places, marks) in self.pieces.items():
            hashes = window_hashes(words, size)
            start = np.flatnonzero(marks[self._first_bits(hashes, marks)])
            low, high = (np.searchsorted(keys, hashes[start], side) for side in ("left", "right"))
            # Pieces that many items share are compared in bounded slices.
            slices = np.cumsum(high - low) // MOST_PAIRS
            for part in np.split(np.arange(len(start)), np.flatnonzero(np.diff(slices)) + 1):
                begin, end, text, item = self._runs(words, begins, size, places, start[part], low[part], high[part])
                np.add.at(edges, begin, 1)
                np.add.at(edges, end, -1)
                for where, number in np.unique(np.stack([text, item]), axis=1).T.tolist():
                    found.setdefault(where, set()).add(number)
        return np.cumsum(edges[:-1]) > 0, found

    def _runs(self, words: np.ndarray, begins: np.ndarray, size: int, places: np.ndarray,
              start: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Begin, end, text and item of the hits around pieces that equal ``places[low:high]``."""
        times = high - low
        start, low = np.repeat(start, times), np.repeat(low - np.cumsum(times) + times, times)
        at = places[low + np.arange(len(low))]
        text = np.searchsorted(begins, start, "right") - 1
        item = np.searchsorted(self.begins, at, "right") - 1
        inside = start + size <= begins[text + 1]
        start, at, text, item = (x[inside] for x in (start, at, text, item))
        before = self._equal(words, start - 1, at - 1, -1, begins[text], self.begins[item])
        behind = self._equal(words, start + size, at + size, 1, begins[text + 1], self.begins[item + 1])
        hit = before + size + behind >= np.minimum(self.window, self.begins[item + 1] - self.begins[item])
        return tuple(x[hit] for x in (start - before, start + size + behind, text, item))

    def _equal(self, words: np.ndarray, here: np.ndarray, there: np.ndarray, step: int,
               text_end: np.ndarray, item_end: np.ndarray) -> np.ndarray:
        """How many words from ``here`` on equal the item's from ``there`` on, as far as a window reaches."""
        left = (here - text_end, there - item_end) if step < 0 else (text_end - here - 1, item_end - there - 1)
        room, count = np.minimum(*left) + 1, np.zeros(len(here), np.int64)
        going = np.arange(len(here))
        for n in range(self.window - self.block):
            going = going[room[going] > n]
            going = going[words[here[going] + n * step] == self.words[there[going] + n * step]]
            count[going] += 1
        return count


def spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character positions of the runs of hit words in the original text."""
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edge = np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    run = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    first, last = np.flatnonzero(run == 1), np.flatnonzero(run == -1) - 1
    # Bytes that continue a UTF-8 character don't count as characters.
    chars = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    return [{"start": int(chars[begins[a]]), "end": int(chars[ends[b]])}
            for a, b in zip(first, last)]


def in_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[Item]]:
    """The benchmark's items in lists of about ``part_bytes`` of text; one empty list if there are none."""
    part, size, parts = [], 0, 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        length = len((item[1] or "").encode())
        if part and size + length > part_bytes:
            yield part
            part, size, parts = [], 0, parts + 1
        part.append((item[0], item[1]))
        size += length
    if part or not parts:
        yield part


def _scanner(spark: SparkSession, items: list[Item], window: int):
    index = spark.sparkContext.broadcast(ItemIndex(items, window))
    hashes = WordHashes()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = {"n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.int64()),
             "hit_spans": pa.list_(span), "hits": pa.binary()}

    @F.arrow_udf("struct<n_words: long, n_hit: long, item_ids: array<long>,"
                 " hit_spans: array<struct<start: long, end: long>>, hits: binary>")
    def scanned(text: pa.Array, earlier_hits: pa.Array, earlier_ids: pa.Array) -> pa.Array:
        out = []
        rows = pa.RecordBatch.from_arrays([text, earlier_hits, earlier_ids], ["text", "hits", "ids"])
        for part in bounded_slices([rows], "text"):
            texts = [raw or b"" for raw in utf8(part, "text")]
            words, begins = joined_words(texts, hashes)
            flags, found = index.value.find(words, begins)
            for n, (raw, hits, ids) in enumerate(zip(texts, *(part.column(c).to_pylist() for c in ("hits", "ids")))):
                count = int(begins[n + 1] - begins[n])
                if n not in found and hits is None:
                    out.append((count, 0, [], [], None))
                    continue
                hit = flags[begins[n]:begins[n + 1]]
                if hits is not None:
                    hit = hit | np.unpackbits(np.frombuffer(hits, np.uint8), count=count).astype(bool)
                ids = {index.value.ids[i] for i in found.get(n, ())}.union(ids or ()) - {None}
                out.append((count, int(hit.sum()), sorted(ids), spans(raw, hit), np.packbits(hit).tobytes()))
        columns = zip(*out) if out else [()] * len(kinds)
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))
    return scanned


def with_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *,
                       window: int = 13, share: int = 20, part_bytes: int = 64_000_000) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are compared in lower case (A-Z only) and without ASCII punctuation.
    A word is hit inside any occurrence of ``window`` consecutive words of an
    item; an item with fewer words must occur whole.  Adds ``n_words``,
    ``n_hit``, ``item_ids`` (sorted ids of the items found), ``hit_spans``
    (character ranges in ``text``) and ``contaminated`` (a hit, and at least
    one word in ``share`` hit), replacing columns of these names.

    Null and blank texts have no words and no hits; null and blank items never
    occur.  Items without an id hit words but can't be listed.

    Every task holds an index of some two to three bytes for each byte of
    benchmark text.  A benchmark of more than ``part_bytes`` takes one pass
    over the documents for each part of that size, with the same result.
    """
    rows = held(docs, hits=F.lit(None).cast("binary"), item_ids=F.lit(None).cast("array<long>"))
    for number, items in enumerate(in_parts(benchmark, part_bytes)):
        if number:
            rows = staged(spark, rows, "benchmark-hits").select("row", "found.hits", "found.item_ids")
        rows = rows.select("row", _scanner(spark, items, window)(
            F.col("row")["text"], F.col("hits"), F.col("item_ids")).alias("found"))
    found = released(rows, docs.columns, **{
        name: F.col("found")[name] for name in ("n_words", "n_hit", "item_ids", "hit_spans")})
    return found.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
