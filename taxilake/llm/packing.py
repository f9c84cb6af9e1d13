"""Packs tokenized documents into training sequences with little waste.

Only documents longer than a sequence are cut.  Placing the pieces is bin
packing, solved by a grouping genetic algorithm.  Its genes are whole
sequences: a child takes well-filled sequences of one parent into the other's
solution, sequences that would then hold a piece twice are dissolved, and
their displaced pieces are placed again by best fit.

Pieces are dealt to islands of a bounded size that evolve on their own, one
group of a Spark job each.  Between epochs every island sends its elite to the
next one.  Islands hold different pieces, so what migrates is the pattern of
an exactly full sequence, the lengths in it; the receiving island fills the
pattern with its own pieces of these lengths.
"""

from __future__ import annotations

import json
import random
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilake.llm.staging import staged
from taxilake.llm.words import bounded_slices

#: How byte-level BPE vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer.json.

    In such files ids rise in merge order, and bytes without a printable
    character of their own are written as the characters from U+0100 on.
    """
    data = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): number
             for token, number in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def _encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text.  The fast encoder gives up on runs of about a million
    white space characters; the tokenizer library reads such texts."""
    fast, library = byte_level_encoding(definition), cache(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(library().encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


def _pieces(definition, capacity: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        for batch in bounded_slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == 1 else pa.int64()) for n, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half the capacity never share a sequence; for each split into
    small and large ones, the small must fit beside or beyond the large.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    below, mass = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half, least = capacity // 2, 0
    for small in range(half + 1):
        large, middle = capacity - small, below[capacity - small] - below[half]
        room = middle * capacity - (mass[large] - mass[half])
        rest = mass[half] - (mass[small - 1] if small else 0) - room
        least = max(least, int(below[-1] - below[half] + max(0, -(-rest // capacity))))
    return least


def best_fit(pieces: Iterable[int], lengths: list[int], capacity: int,
             sequences: Iterable[list[int]] = ()) -> list[list[int]]:
    """Put each piece where it leaves the least room, beside the given sequences."""
    packed, by_room, rooms = [], defaultdict(list), 0
    for sequence in sequences:
        room = capacity - sum(lengths[i] for i in sequence)
        by_room[room].append(len(packed))
        packed.append(list(sequence))
        rooms |= 1 << room
    for piece in pieces:
        size = lengths[piece]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            packed[at].append(piece)
        else:
            room, at = capacity, len(packed)
            packed.append([piece])
        by_room[room - size].append(at)
        rooms |= 1 << room - size
    return packed


def evolve(lengths: list[int], capacity: int, elite: list[list[int]] = (), *,
           people: int = 4, generations: int = 30, seed: int = 0) -> list[list[int]]:
    """The best packing found for one island's pieces, as lists of their numbers."""
    chance = random.Random(seed)
    falling = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    least = fewest_sequences(np.array(lengths), capacity)

    def worth(packed: list[list[int]]) -> tuple[int, int]:
        return -len(packed), sum(sum(lengths[i] for i in s) ** 2 for s in packed)

    def completed(genes: list[list[int]], other: list[list[int]] = ()) -> list[list[int]]:
        taken = {i for s in genes for i in s}
        whole = [s for s in other if taken.isdisjoint(s)]
        taken.update(i for s in whole for i in s)
        return best_fit([i for i in falling if i not in taken], lengths, capacity, genes + whole)

    stock, immigrants = defaultdict(list), []
    for i in falling:
        stock[lengths[i]].append(i)
    for pattern in elite:
        while all(len(stock[size]) >= pattern.count(size) for size in pattern):
            immigrants.append([stock[size].pop() for size in pattern])
    crowd = [best_fit(falling, lengths, capacity), completed(immigrants)]
    while len(crowd) < people:
        loose = sorted(falling, key=lambda i: lengths[i] * chance.uniform(0.8, 1), reverse=True)
        crowd.append(best_fit(loose, lengths, capacity))
    crowd.sort(key=worth, reverse=True)
    for _ in range(generations):
        if len(crowd[0]) == least:
            break
        one, other = chance.sample(crowd, 2)
        full = [s for s in other if sum(lengths[i] for i in s) == capacity]
        genes = chance.sample(full, len(full) // 2)
        crowd[-1] = completed(genes, chance.sample(one, len(one) * 9 // 10))
        crowd.sort(key=worth, reverse=True)
    return crowd[0]


PLACED = "island long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence long, offset long"


def _settled(capacity: int):
    """One island's epoch: its pieces and the patterns that came in."""
    def run(key: tuple[pa.Scalar, ...], pieces: pa.Table, elite: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = pieces.column("length").to_pylist()
        patterns = sorted(p for held in elite.column("patterns").to_pylist() for p in held)
        sequence, offset = np.empty((2, len(lengths)), np.int64)
        for number, held in enumerate(evolve(lengths, capacity, patterns, seed=key[0].as_py())
                                      if lengths else ()):
            at = 0
            for i in held:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return pieces.append_column("sequence", pa.array(sequence)).append_column(
            "offset", pa.array(offset))
    return run


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer_file: str, *,
                     capacity: int = 2048, end_id: int = 0, island_pieces: int = 8192,
                     epochs: int = 2) -> DataFrame:
    """Where each piece of each document lies in sequences of ``capacity`` tokens.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; ``tokenizer_file``
    is a byte-level BPE tokenizer.json, read on the driver.  A document is the
    ids of its text, with special tokens written in it read as such, followed
    by ``end_id``; a null text is empty and gives that id alone.  Only
    documents over the capacity are cut, and then the first piece is the short
    one.

    Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids
    as unsigned little-endian 32-bit numbers), ``sequence_id`` and ``offset``
    (place in the sequence, without gaps).  Repeated rows and rows that share
    an id are documents of their own.  No documents give no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    pieces = staged(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(definition, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    islands = 1 + pieces.count() // island_pieces
    placed = pieces.select(
        F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(islands)).alias("island"), "*")
    elite = spark.createDataFrame([], "island long, patterns array<array<long>>")
    for epoch in range(epochs):
        if epoch:
            full = (placed.groupBy("island", "sequence")
                    .agg(F.sum("length").alias("held"), F.sort_array(F.collect_list("length")).alias("pattern"))
                    .where((F.col("held") == capacity) & (F.size("pattern") > 1)))
            elite = full.groupBy(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island")).agg(
                F.slice(F.sort_array(F.collect_set("pattern")), 1, 256).alias("patterns"))
            placed = placed.drop("sequence", "offset")
        placed = staged(spark, placed.groupBy("island").cogroup(elite.groupBy("island")).applyInArrow(
            _settled(capacity), PLACED), "packed")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("island") * 2**32 + F.col("sequence")).cast("long").alias("sequence_id"),
                         "offset")
