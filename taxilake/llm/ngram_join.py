"""Links between all documents whose word n-gram sets are similar, none lost.

1. Every text becomes a set of n-gram hashes.  Texts with equal sets form one
   class, so exact copies take part once.
2. All sets are ordered by the hashes.  Similar sets must share some of their
   first n-grams, so only these are counted over the corpus, and classes that
   share too few of them with any other class are done.
3. The others' first n-grams are ordered again, rare ones first.  Two similar
   sets must share one of the first of these, so n-grams that very many texts
   hold (a common line, a licence) bring no texts together.
4. Classes that are connected in this way are compared in a prefix tree, which
   holds a bounded block of them.  Where connected classes take more than one
   block, a class is then compared with those outside its own group that share
   one of its rare n-grams, and no others.  So many classes that are connected
   but not similar, as in any large corpus, don't all meet each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.prefix_tree import PrefixTree
from taxilake.llm.shingles import shingle_set, shingle_sets
from taxilake.llm.staging import staged
from taxilake.llm.words import WordHashes, bounded_slices, utf8
from taxilake.operators.bitmaps import possibly_among


def first_values(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's first values to look at, and how many of them any
    similar set holds among its own.

    Two sets that share ``n`` values share ``k`` of them among the first
    ``size - n + k`` of each, whatever ``k`` is.  A larger ``k`` sends more
    values around and leaves fewer sets open; small sets need a larger share.
    """
    def k(least_size: int) -> int:
        return max(1, min(least_size // 2, 16 + least_size // 32))

    least = -(-percent * size // 100)  # values shared with any similar set, and the size of the smallest
    return min(size, size - least + k(size)), k(least)


def _first_values(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in bounded_slices(batches, "text"):
            sets = [shingle_set(text, size, hashes) for text in utf8(batch, "text")]
            looks = [first_values(len(s), percent) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([need for _, need in looks], pa.int32()),
                pa.array([s[:n].view(np.int64) for s, (n, _) in zip(sets, looks)], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "need", "first_values"])
    return run


def _rare_values(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Values of each class (``node``) of which any two similar ones share at least one."""
    values = classes.select("node", "need", F.explode("first_values").alias("value"))
    counts = staged(spark, values.groupBy("value").count().where("count > 1"), "shared-values")
    # Most values are held once.  A bitmap of the others keeps them out of the shuffle.
    shared = possibly_among(values, counts.select(F.col("value").alias("id")), "value").join(counts, "value")
    rare_first = shared.groupBy("node", "need").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("held"))
    # Values that no other set holds come before these; the last need - 1 can be left out.
    keys = rare_first.where(F.size("held") >= F.col("need")).select("node", F.explode(
        F.slice("held", F.lit(1), F.size("held") - F.col("need") + 1)).alias("key")).select("node", "key.value")
    return staged(spark, keys, "rare-values")


def _possible_links(keys: DataFrame) -> DataFrame:
    """Pairs that connect all classes which may be similar."""
    firsts = keys.groupBy("value").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    return keys.join(firsts, "value").where("node != first").select("first", "node").distinct()


def _compare(percent: int):
    """Links between the groups of each block; rows arrive sorted by block."""
    names = ["main", "block", "node", "root", "held", "asks", "shingles"]

    def links(rows: list[tuple]) -> Iterator[tuple[bytes, bytes]]:
        values = [np.frombuffer(row[-1], np.uint64) for row in rows]
        _, inverse, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        # Frequent values first, so that near copies share long paths.
        ranks = np.empty(len(counts), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        sets = [np.sort(s) for s in np.split(ranks[inverse], np.cumsum([len(v) for v in values])[:-1])]
        held = [i for i, row in enumerate(rows) if row[4]]
        tree = PrefixTree([sets[i] for i in held], [rows[i][3] for i in held], percent)
        marks = np.zeros(len(counts), np.int8)
        for row, own in zip(rows, sets):
            if row[5]:
                yield from ((row[2], rows[held[i]][2]) for i in tree.links(own, row[3], marks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in bounded_slices(batches, "shingles")
                for row in zip(*(batch.column(name).to_pylist() for name in names)))
        for _, block in groupby(rows, lambda row: row[:2]):
            block = list(block)
            found = list(links(block)) if len(block) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["a", "b"])
    return run


def _dealt(blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), blocks).cast("int")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def ngram_links(spark: SparkSession, sets: DataFrame, near: DataFrame, keys: DataFrame, percent: int,
                block_sets: int, block_shingles: int) -> DataFrame:
    """Links that connect all similar sets.

    ``near`` has each ``node`` with the ``main`` node of those it may be linked
    with, and ``keys`` values of each node, of which similar sets share one.  Returns pairs of nodes whose sets are similar, not all of them, but
    enough to connect every two that are.
    """
    def compared(rows: DataFrame) -> DataFrame:
        return staged(spark, rows.join(sets, "node").repartition("main", "block").sortWithinPartitions(
            "main", "block", "node").mapInArrow(_compare(percent), "a binary, b binary"), "set-links")

    blocks = F.ceil(F.greatest(F.count("*") / block_sets, F.sum("n") / block_shingles)).cast("int")
    near = near.join(sets.select("node", (F.octet_length("shingles") / 8).alias("n")), "node")
    placed = staged(spark, near.join(near.groupBy("main").agg(blocks.alias("blocks")), "main"), "tree-blocks")
    yes, no = F.lit(True), F.lit(False)
    # Each block is searched for all its sets.  The main node is in every block, so near copies of it meet there.
    own = placed.select("main", _dealt(F.col("blocks")).alias("block"), "node", F.col("node").alias("root"),
                        yes.alias("held"), yes.alias("asks"))
    large = placed.where("blocks > 1")
    guests = large.where("node = main").select("main", _every(F.col("blocks")).alias("block"), "node", _dealt(
        F.col("blocks")).alias("home"), "blocks").where("block != home").select(
        "main", "block", "node", F.col("node").alias("root"), yes.alias("held"), yes.alias("asks"))
    links = compared(own.union(guests))

    # Of the sets with a value in common, those outside the largest group are searched for among all of them.
    # What meets is gathered by that group, so sets that share many values meet once.
    roots = connected_components(spark, links)
    rooted = staged(spark, large.join(roots, "node", "left").select(
        "node", "n", F.coalesce("root", "node").alias("root")), "rooted-sets")
    shared = possibly_among(keys, rooted.select(F.col("node").alias("id")), "node").join(rooted, "node")
    largest = shared.groupBy("value", "root").count().groupBy("value").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    met = staged(spark, shared.join(largest, "value").select("main", "node", "root", "n").distinct(), "open-sets")
    asking = met.where("root != main")
    homes, turns = (rows.groupBy("main").agg(blocks.alias(name)) for rows, name in ((met, "blocks"), (asking, "turns")))
    met, asking = (rows.join(homes, "main").join(turns, "main") for rows in (met, asking))
    block = F.col("home") * F.col("turns") + F.col("turn")
    held = met.select("main", _dealt(F.col("blocks")).alias("home"), "turns", _every(
        F.col("turns")).alias("turn"), "node", "root").select("main", block.alias("block"), "node", "root",
                                                             yes.alias("held"), no.alias("asks"))
    asks = asking.select("main", _every(F.col("blocks")).alias("home"), "turns", _dealt(
        F.col("turns"), 1).alias("turn"), "node", "root").select("main", block.alias("block"), "node", "root",
                                                                no.alias("held"), yes.alias("asks"))
    return links.union(compared(held.union(asks)))


def similar_documents(spark: SparkSession, docs: DataFrame, *, shingle_words: int = 4, percent: int = 85,
                      block_sets: int = 1024, block_shingles: int = 2_000_000) -> DataFrame:
    """Each document with the group of documents that similarity links it to.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.  Two documents are linked if their sets of word n-grams, A-Z
    counted as a-z, have at least ``percent`` of their union in common.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to.  Null, empty and blank texts have no n-grams and are
    linked with nothing.  Repeated rows give repeated results; rows that share
    an id but not a text are judged by their own texts.  A row without an id
    takes part, and a group of such rows only has no ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    read = staged(spark, docs.mapInArrow(_first_values(shingle_words, percent), (
        "doc_id long, n_shingles long, node binary, need int, first_values array<long>")), "first-values")
    classes = staged(spark, read.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("need").alias("need"),
        F.first("first_values").alias("first_values")), "set-classes")
    keys = _rare_values(spark, classes)
    near = staged(spark, connected_components(spark, _possible_links(keys)).select(
        "node", F.col("root").alias("main")), "near-classes")
    sets = staged(spark, shingle_sets(docs, classes.select("node", "doc_id").join(near, "node", "left_semi"),
                                      shingle_words).dropDuplicates(["node"]), "ngram-sets")
    roots = connected_components(spark, ngram_links(spark, sets, near, keys, percent, block_sets, block_shingles))
    groups = classes.select("node", "doc_id").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    groups = groups.join(groups.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select(
        "node", "component_id")
    return read.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
