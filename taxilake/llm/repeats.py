"""Cuts out passages that repeat earlier text, within or across documents.

A passage is judged by its windows of consecutive words.  Exact grouping of
all windows of a corpus would shuffle several times its size, so two passes
over the text narrow it down:

1. Each window is stood for by its anchor, the word gram with the smallest
   hash in it.  Equal windows have equal anchors, so the count of a window's
   anchor is never below the window's own count, and neighbouring windows
   mostly share one anchor.  Tasks count anchors in a count-min sketch; the
   partial sketches are merged slice by slice.
2. Only windows whose estimate is two or more are grouped exactly, by a hash
   of their words, and the earliest of each group stays.  The sketch never
   underestimates, so no repeat is lost.  Each task sends a window once,
   however often it holds it.  Windows meet by their anchor, which keeps
   neighbours together; those with a frequent anchor, such as the different
   windows across the edges of a common line, meet by their own hash instead.

The merged sketch is one bit per cell ("seen twice or more") and has a fixed
size, and so has the list of the cells that are seen often.  On a corpus that
overfills the sketch, more windows pass on to the exact grouping; the result
stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.rows import held, released
from taxilake.llm.words import WordHashes, bounded_slices, mix, utf8, window_hashes

SLICE_BITS = 20
#: At most so many cells of a slice are listed as frequent.
OFTEN_CELLS = 1 << 13
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: 96 bits that stand for a window's words, beside its group.
HASH = np.dtype([("one", "<u8"), ("two", "<u4")])
#: Stands for a missing doc_id, before all others.
NO_ID = -(2**63)


def anchors(words: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor position (the leftmost smallest gram), and the gram hashes."""
    grams = window_hashes(words, gram)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = 1, window - gram + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), grams


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(hashes + np.uint64((row + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(64 - bits)


def _binary(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose values hold ``counts`` items of ``data`` each."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _values(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All items of a binary column, and how many each value holds."""
    parts = column.to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(parts), kind), np.array([len(p) // size for p in parts], np.int64)


def _partial_sketches(window: int, gram: int, depth: int, bits: int, flush: int = 2_000_000):
    def parts(found_hashes: list[np.ndarray]) -> pa.RecordBatch:
        hashes, slices, found = np.concatenate(found_hashes), [], []
        for row in range(depth):
            cell, times = np.unique(cells(hashes, row, bits), return_counts=True)
            cell = cell.astype(np.int64)
            # Counts are rounded down to a power of two, which tells one from more.
            code = (cell & (1 << SLICE_BITS) - 1 | (np.frexp(times)[1] - 1).astype(np.int64) << SLICE_BITS
                    ).astype(np.uint32)
            at = cell >> SLICE_BITS
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            slices.append(at[starts] + (row << bits - SLICE_BITS))
            found.append(_binary(code, np.diff(starts, append=len(code))))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(slices), pa.int64()), pa.concat_arrays(found)],
            ["slice", "cells"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = WordHashes(), []
        for batch in bounded_slices(batches, "text"):
            for text in utf8(batch, "text"):
                words = hashes.of((text or b"").split())
                if len(words) >= window:
                    at, grams = anchors(words, window, gram)
                    held.append(grams[at[np.flatnonzero(np.diff(at, prepend=-1))]])
            if sum(map(len, held)) >= flush:
                yield parts(held)
                held = []
        if held:
            yield parts(held)
    return run


def _merged_slices(often: int):
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLICE_BITS, np.int64)
        for batch in batches:
            for part in batch.column("cells"):
                code = np.frombuffer(part.as_buffer(), np.uint32)
                seen[code & np.uint32((1 << SLICE_BITS) - 1)] += 1 << (code >> np.uint32(SLICE_BITS)).astype(np.int64)
        number, total = key[0].as_py(), int(seen.sum())
        # No more than OFTEN_CELLS cells can hold this share of the slice's total each.
        listed = np.flatnonzero(seen >= max(often, total // OFTEN_CELLS + 1))
        yield pa.RecordBatch.from_pydict({
            "slice": [number], "total": [total], "twice": [np.packbits(seen > 1).tobytes()],
            "often": [(listed + (number << SLICE_BITS)).tobytes()]})
    return run


def _suspected_windows(sketch, window: int, gram: int, depth: int, bits: int, groups: int):
    def estimated_twice(hashes: np.ndarray) -> np.ndarray:
        twice = np.ones(len(hashes), bool)
        for row, flags in enumerate(np.frombuffer(sketch.value[0], np.uint8).reshape(depth, -1)):
            cell = cells(hashes, row, bits).astype(np.int64)
            twice &= (flags[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
        return twice

    def estimated_often(hashes: np.ndarray) -> np.ndarray:
        listed = np.append(np.frombuffer(sketch.value[1], np.int64), np.iinfo(np.int64).max)
        often = np.ones(len(hashes), bool)
        for row in range(depth):
            cell = cells(hashes, row, bits).astype(np.int64) + (row << bits)
            often &= listed[np.searchsorted(listed, cell)] == cell
        return often

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in bounded_slices(batches, "text", 12 << 20):
            ids = batch.column("doc_id").to_pylist()
            keys, texts = batch.column("text_key").to_pylist(), utf8(batch, "text")
            docs, held = {}, []
            for i in sorted(range(len(ids)), key=lambda i: (ids[i], keys[i])):
                words = hashes.of((texts[i] or b"").split())
                if len(words) < window or (ids[i], keys[i]) in docs:
                    continue
                at, grams = anchors(words, window, gram)
                new = np.diff(at, prepend=-1) != 0
                start = np.flatnonzero(estimated_twice(grams[at[new]])[np.cumsum(new) - 1])
                if len(start):
                    order = docs.setdefault((ids[i], keys[i]), len(docs))
                    held.append((np.full(len(start), order), start, grams[at[start]],
                                 window_hashes(words, window)[start],
                                 window_hashes(words, window, 0xD6E8FEB86659FD93)[start]))
            if not held:
                continue
            doc, start, anchor, one, two = map(np.concatenate, zip(*held))
            order = np.lexsort((two, one))
            same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
            group = (np.where(estimated_often(anchor), one, anchor) % np.uint64(groups)).astype(np.int64)
            group[order[1:][same]] = -1  # known to repeat; the first of each is still open
            order = np.lexsort((start, group, doc))
            doc, start, group, one, two = (x[order] for x in (doc, start, group, one, two))
            begins = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(group, prepend=-2) != 0))
            counts, group, doc = np.diff(begins, append=len(doc)), group[begins], doc[begins]
            found = np.array(list(docs), np.int64)[doc]
            open_ones = np.repeat(group >= 0, counts)
            hashes_held = np.empty(int(open_ones.sum()), HASH)
            hashes_held["one"], hashes_held["two"] = one[open_ones], two[open_ones]
            yield pa.RecordBatch.from_arrays([
                # Known repeats need no group; they are spread by document.
                pa.array(np.where(group >= 0, group, found[:, 1] % groups)),
                pa.array(found[:, 0]), pa.array(found[:, 1]),
                _binary(start.astype(np.uint32), counts),
                _binary(hashes_held, np.where(group >= 0, counts, 0))],
                ["group", "doc_id", "text_key", "starts", "hashes"])
    return run


def _all_but_first(table: pa.Table) -> pa.Table:
    """The windows of a group that equal an earlier one, by document.

    Rows without hashes hold windows that are known to repeat.
    """
    is_open = pc.greater(pc.binary_length(table.column("hashes")), 0)
    known = table.filter(pc.invert(is_open)).select(["doc_id", "text_key", "starts"])
    table = table.filter(is_open)
    if not table.num_rows:
        return known
    start, counts = _values(table.column("starts"), np.uint32)
    hashes = _values(table.column("hashes"), HASH)[0]
    row = np.repeat(np.arange(len(counts)), counts)
    doc, key = (table.column(c).to_numpy()[row] for c in ("doc_id", "text_key"))
    order = np.lexsort((start, key, doc, hashes["two"], hashes["one"]))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeats = np.zeros(len(start), bool)
    repeats[order] = ((start[order] != start[first]) | (key[order] != key[first])
                      | (doc[order] != doc[first]))
    left = np.bincount(row[repeats], minlength=len(counts))
    table = table.select(["doc_id", "text_key"]).append_column(
        "starts", _binary(start[repeats], left))
    return pa.concat_tables([known, table.filter(pa.array(left > 0))])


def cut(text: bytes, starts: np.ndarray, window: int) -> tuple[bytes, int]:
    """The text without the words that windows from ``starts`` cover, and their number."""
    blank = SPACES[np.frombuffer(text, np.uint8)]
    begins = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    edges = np.zeros(len(begins) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    covered = np.cumsum(edges[:-1]) > 0
    # A removed word goes with the white space behind it.
    spans = np.diff(np.append(begins, len(text)))
    keep = np.append(np.ones(begins[0], bool), np.repeat(~covered, spans))
    return np.frombuffer(text, np.uint8)[keep].tobytes(), int(covered.sum())


def suspected_windows(spark: SparkSession, read: DataFrame, *, window: int, gram: int,
                      sketch_depth: int, sketch_bits: int, often: int = 20_000,
                      group_windows: int = 500_000) -> DataFrame:
    """The windows that may repeat, by ``group``; equal ones are in the same group.

    ``read`` has ``doc_id``, ``text_key`` and ``text``.  Groups get about
    ``group_windows`` windows at most; an anchor seen ``often`` times has its
    windows spread over all groups.
    """
    merged = (read.select("text")
              .mapInArrow(_partial_sketches(window, gram, sketch_depth, sketch_bits),
                          "slice long, cells binary")
              .groupBy("slice").applyInArrow(
                  _merged_slices(often), "slice long, total long, twice binary, often binary"))
    flags, total, listed = bytearray(sketch_depth << sketch_bits - 3), 0, []
    size = 1 << SLICE_BITS - 3
    for part in merged.collect():
        flags[part["slice"] * size:(part["slice"] + 1) * size] = part["twice"]
        total += part["total"]
        listed.append(np.frombuffer(part["often"], np.int64))
    listed = np.sort(np.concatenate([np.empty(0, np.int64), *listed]))
    sketch = spark.sparkContext.broadcast((bytes(flags), listed.tobytes()))
    del flags

    # An anchor stands for about six windows.
    groups = 1 + total // sketch_depth * 6 // group_windows
    return read.mapInArrow(
        _suspected_windows(sketch, window, gram, sketch_depth, sketch_bits, groups),
        "group long, doc_id long, text_key long, starts binary, hashes binary")


def without_repeats(spark: SparkSession, docs: DataFrame, *, window: int = 20, gram: int = 10,
                    sketch_depth: int = 2, sketch_bits: int = 27, often: int = 20_000) -> DataFrame:
    """The documents with every repeated passage cut from ``text``.

    A word is cut if it lies in a window of ``window`` words whose word
    sequence also starts earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one.  Windows are judged on the texts as given.  The
    white space between the words that stay is kept as it was.

    All columns stay as they are but ``text``, and ``n_words`` and
    ``n_removed`` are added (replacing columns of these names).  A null text
    has no words and stays null; texts of fewer than ``window`` words are
    never cut.  Rows without a ``doc_id`` come before all others.  Rows with
    equal id and text count as one document, so neither loses its words to
    the other; rows that share only the id are ordered by a hash of the text.

    The sketch takes ``sketch_depth * 2**sketch_bits`` bits (32 MB) in each
    task, on the driver and in the broadcast, at any corpus size.  Windows whose
    anchor is seen ``often`` times are spread over many tasks; the list of these
    anchors takes 16 MB at most, as the bar rises with the corpus.
    """
    if sketch_bits < SLICE_BITS or gram > window:
        raise ValueError("sketch_bits must be 20 or more, and gram at most window")
    read = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64("text").alias("text_key"), "text")
    repeats = suspected_windows(
        spark, read, window=window, gram=gram, sketch_depth=sketch_depth, sketch_bits=sketch_bits,
        often=often).groupBy("group").applyInArrow(
        _all_but_first, "doc_id long, text_key long, starts binary")
    repeats = repeats.groupBy("doc_id", "text_key").agg(F.collect_list("starts").alias("starts"))

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def trimmed(text: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for raw, found in zip(text.cast(pa.binary()), starts):
            raw = raw.as_py()
            words, removed = len((raw or b"").split()), 0
            if found.is_valid:
                at = np.frombuffer(b"".join(found.as_py()), np.uint32).astype(np.int64)
                raw, removed = cut(raw, at, window)
            out.append((raw, words, removed))
        texts, words, removed = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()),
             pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    rows = held(docs, doc_id=F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                text_key=F.xxhash64("text")).join(repeats, ["doc_id", "text_key"], "left")
    rows = rows.select("row", trimmed(F.col("row")["text"], F.col("starts")).alias("trimmed"))
    return released(rows, docs.columns, **{
        name: F.col("trimmed")[name] for name in ("text", "n_words", "n_removed")})
