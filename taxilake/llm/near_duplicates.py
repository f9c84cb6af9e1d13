"""Groups of documents whose texts are nearly the same.

1. Every text becomes a set of word shingles.  Texts with equal sets form one
   class, so exact copies take part once, however many there are.
2. A set is summarised by a *fast similarity sketch*: in each round every
   shingle is thrown into one bin with a random value and each bin keeps its
   smallest.  Later rounds only reach bins that are still empty, and the last
   rounds throw everything into one given bin each, so all bins fill.  The
   share of equal bins of two sketches estimates the sets' similarity.
3. Groups of bins (bands) are hashed.  Classes that agree on a band share a
   bucket and are compared with the bucket's smallest member only.
4. Where a bucket still holds several components, the classes outside its
   largest one stay open.  All open classes of a component are compared with
   its members and with each other, in blocks.  After this every pair that
   shares a bucket is linked or known to be unlinked, though no bucket is
   ever paired with itself.
5. The similarity that links two classes is always that of their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.shingles import shingle_set, shingle_sets
from taxilake.llm.staging import staged
from taxilake.llm.words import WordHashes, bounded_slices, mix, utf8

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set."""
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    sketch = np.full(len(sets) * bins, EMPTY)
    for turn in range(2 * bins):
        thrown = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < bins:
            at = ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            at = turn - bins
        np.minimum.at(sketch, rows * bins + at,
                      np.uint64(turn << 32) | (thrown & np.uint64(0xFFFFFFFF)))
        unfilled = (sketch.reshape(-1, bins) == EMPTY).any(axis=1)
        if not unfilled.any():
            break
        again = unfilled[rows]
        values, rows = values[again], rows[again]
    return sketch.reshape(-1, bins)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each sketch; bands never share keys."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketches), 1))
    for column in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, column])
    return keys.view(np.int64)


def _sketcher(size: int, bins: int, bands: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in bounded_slices(batches, "text"):
            sets = [shingle_set(text, size, hashes) for text in utf8(batch, "text")]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, marks, digests = ([None] * len(sets) for _ in range(3))
            if full:
                sketches = similarity_sketches([sets[i] for i in full], bins)
                band, small = band_keys(sketches, bands), mix(sketches).astype(np.uint8)
                for n, i in enumerate(full):
                    keys[i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                    marks[i], digests[i] = band[n], small[n].tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                pa.array(marks, pa.list_(pa.int64())), pa.array(digests, pa.binary())],
                ["doc_id", "n_shingles", "node", "bands", "sketch"])
    return run


def _linked(percent: int):
    """Keep the pairs whose full sets are similar enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one = np.frombuffer(one.as_buffer(), np.uint64)
                other = np.frombuffer(other.as_buffer(), np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _across_components(least_equal: int, percent: int):
    """A link from each query to each other component that it belongs to.

    Rows arrive sorted by group and block, members before queries, so only
    the members of one block are held.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, nodes, roots, sketches, sets = None, [], [], [], []
        for batch in bounded_slices(batches, "shingles"):
            found = []
            for row in batch.to_pylist():
                if (row["main"], row["block"]) != place:
                    place = (row["main"], row["block"])
                    nodes, roots, sketches, sets = [], [], [], []
                own, sketch = (np.frombuffer(row[c], kind) for c, kind in (
                    ("shingles", np.uint64), ("sketch", np.uint8)))
                if not row["asks"]:
                    for held, value in ((nodes, row["node"]), (roots, row["root"]),
                                        (sketches, sketch), (sets, own)):
                        held.append(value)
                    continue
                if isinstance(sketches, list):
                    sketches = np.array(sketches).reshape(len(nodes), -1)
                like = [] if not nodes else [
                    i for i in np.flatnonzero((sketches == sketch).sum(axis=1) >= least_equal)
                    if roots[i] != row["root"]]
                if like:
                    sizes = np.array([len(sets[i]) for i in like])
                    values = np.concatenate([sets[i] for i in like])
                    at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                    both = np.add.reduceat((own[at] == values).astype(np.int64),
                                           np.append(0, np.cumsum(sizes[:-1])))
                    linked = 100 * both >= percent * (len(own) + sizes - both)
                    found += {roots[i]: (row["node"], nodes[i])
                              for i, yes in zip(like, linked) if yes}.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in found], pa.binary()) for i in (0, 1)], ["a", "b"])
    return run


def _like_sketches(least_equal: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(f"sketch_{c}").to_pylist()), np.uint8)
                          .reshape(batch.num_rows, -1) if batch.num_rows else np.empty((0, 1))
                          for c in "ab")
            like = (one == other).sum(axis=1) >= least_equal
            yield batch.select(["a", "b"]).filter(pa.array(like))
    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, *, shingle_words: int = 5,
                    percent: int = 75, bins: int = 160, bands: int = 40,
                    block_rows: int = 1024) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.  Two texts are linked if their shingle sets have at least
    ``percent`` of their union in common, and groups are the connected
    components of the links.  Two texts exactly at 75 percent share none of
    the 40 bands of 4 bins with a probability of 3 in 10 million.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (true for the document with that id).  Null,
    empty and blank texts have no shingles and are groups of their own.
    Repeated rows give repeated results; rows that share an id but not a text
    are judged by their own texts.  A row without an id takes part, and is
    kept only if no row of its group has an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = staged(spark, docs.mapInArrow(
        _sketcher(shingle_words, bins, bands),
        "doc_id long, n_shingles long, node binary, bands array<long>, sketch binary"), "sketches")
    classes = (sketched.where("node is not null").groupBy("node")
               .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                    F.first("sketch").alias("sketch")))
    classes = staged(spark, classes, "text-classes")

    in_bands = classes.select("node", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").count().where("count > 1")
    members = staged(spark, in_bands.join(shared, "bucket").select("bucket", "node"), "buckets")
    members = members.join(members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n")), "bucket")
    sketches = staged(spark, classes.select("node", "doc_id", "sketch").join(
        members.select("node").distinct(), "node", "left_semi"), "candidate-sketches")
    sets = staged(spark, shingle_sets(docs, sketches, shingle_words), "shingle-sets").dropDuplicates(["node"])

    # Five standard deviations below the number of equal bins at the threshold.
    share = percent / 100
    least_equal = int(bins * share - 5 * (bins * share * (1 - share)) ** 0.5)

    stars = members.where("node != first").select(
        F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    side = {c: sketches.select(F.col("node").alias(c), F.col("sketch").alias(f"sketch_{c}"))
            for c in "ab"}
    alike = stars.join(side["b"], "b").join(side["a"], "a").select(
        "a", "b", "sketch_a", "sketch_b").mapInArrow(_like_sketches(least_equal),
                                                     "a binary, b binary")
    alike = staged(spark, alike, "like-pairs")
    side = {c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab"}
    links = alike.join(side["b"], "b").join(side["a"], "a").select("a", "b", "set_a", "set_b").mapInArrow(
        _linked(percent), "a binary, b binary")
    roots = connected_components(spark, links)

    placed = members.where("n > 2").join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"))
    placed = staged(spark, placed, "bucket-members")
    largest = (placed.groupBy("bucket", "root").count().groupBy("bucket")
               .agg(F.max_by("root", "count").alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    asking = staged(spark, placed.join(largest, "bucket").where("root != main").select(
        "main", "node", "root").distinct(), "open-classes")
    inside = placed.select("node", "root").distinct().join(
        asking.select(F.col("main").alias("root")).distinct(), "root", "left_semi").select(
        F.col("root").alias("main"), "node", "root")
    present = staged(spark, inside.union(asking), "compared-classes")
    # Members and open classes are both dealt into parts, and every two parts meet in a block.
    parts = present.join(asking.select("main", "node", F.lit(1).alias("open")), ["main", "node"], "left").groupBy(
        "main").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"),
                    F.ceil(F.count("open") / block_rows).cast("int").alias("turns"))
    part, turn = (F.pmod(F.xxhash64("node", F.lit(salt)), of).cast("int") for salt, of in enumerate(("parts", "turns")))
    each = {of: F.explode(F.sequence(F.lit(0), F.col(of) - 1)) for of in ("parts", "turns")}
    block = (F.col("part") * F.col("turns") + F.col("turn")).alias("block")
    rows = present.join(parts, "main").select("*", part.alias("part"), each["turns"].alias("turn")).select(
        "main", block, F.lit(False).alias("asks"), "node", "root").union(
        asking.join(parts, "main").select("*", turn.alias("turn"), each["parts"].alias("part")).select(
            "main", block, F.lit(True).alias("asks"), "node", "root"))
    more = (rows.join(sketches.select("node", "sketch"), "node").join(sets, "node")
            .repartition("main", "block").sortWithinPartitions("main", "block", "asks")
            .mapInArrow(_across_components(least_equal, percent), "a binary, b binary"))
    roots = connected_components(spark, more.union(roots.select("root", "node")))

    groups = classes.select("node", "doc_id").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(smallest, "root").select("node", "component_id")
    return sketched.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns kept.

    Rows that share an id and a text count as one document, also without an id.
    """
    kept = near_duplicates(spark, docs, **settings).where("kept").select(
        F.col("doc_id").alias("_kept_id")).distinct()
    kept = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
    repeated = docs.groupBy(F.col("doc_id").alias("_repeated_id")).count().where("count > 1").select("_repeated_id")
    if not repeated.head(1):
        return kept
    again = kept["doc_id"].eqNullSafe(repeated["_repeated_id"])
    once = kept.join(repeated, again, "left_semi").withColumn("_text_digest", F.md5("text")).dropDuplicates(
        ["doc_id", "_text_digest"]).drop("_text_digest")
    return kept.join(repeated, again, "left_anti").union(once)
