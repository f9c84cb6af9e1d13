"""A hash tree over a dataset, with a proof for every row.

Every row becomes a leaf.  The leaves of a group, in order, are hashed in runs
of ``fanout`` into parents, these again, and so on up to the group's root; the
roots of all groups are hashed in the same way up to one root for the dataset.

While a parent is hashed, a copy of the hash state before each child is kept.
To see what another value of a row does to the root, the state before that row
is taken up again with the new value and the siblings to its right only, and
so on upwards; siblings to the left are never hashed twice.

The tree is built in blocks of ``fanout ** 3`` nodes, so no task holds more of
it than that, whatever the sizes of the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.llm.staging import staged

HEX = 64
BLOCK_LEVELS = 3


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in lower-case hex of the values with their lengths in bytes.

    A value is written as its length in UTF-8, a colon and its text, null as a
    hyphen, so rows that differ never give the same input.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of a row in its ``tree``, and ``size``, the tree's rows.

    Rows are sorted in ranges over all trees, so a tree that holds most of them
    is spread like the others.
    """
    kept = staged(spark, rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "tree-order")
    ranges = kept.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "range", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return kept.join(ranges, ["tree", "range"]).select(
        *rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("pos"), "size")


class Block:
    """The lowest levels of a tree over consecutive nodes.

    ``states`` holds, per level and node, the hash state of the node's parent
    just before the node.
    """

    def __init__(self, nodes: list[str], size: int, fanout: int) -> None:
        self.fanout, self.runs, self.states = fanout, [], []
        while size > 1 and len(self.runs) < BLOCK_LEVELS:
            runs = ["".join(nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
            states, nodes = [], []
            for run in runs:
                state = sha256()
                for at in range(0, len(run), HEX):
                    states.append(state.copy())
                    state.update(run[at:at + HEX].encode())
                nodes.append(state.hexdigest())
            self.runs.append(runs)
            self.states.append(states)
            size = -(-size // fanout)
        self.top, self.size = nodes[0], size

    def siblings(self, at: int) -> Iterator[tuple[str, str]]:
        """The siblings to the left and right of a node and of each node above it."""
        for runs in self.runs:
            run, slot = runs[at // self.fanout], HEX * (at % self.fanout)
            yield run[:slot], run[slot + HEX:]
            at //= self.fanout

    def folded(self, at: int, value: str) -> str:
        """The block's top if its node ``at`` were ``value``."""
        for runs, states in zip(self.runs, self.states):
            state = states[at].copy()
            state.update((value + runs[at // self.fanout][HEX * (at % self.fanout + 1):]).encode())
            value, at = state.hexdigest(), at // self.fanout
        return value


def _blocks(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[tuple[tuple, list[dict]]]:
    rows = (dict(zip(names, row)) for batch in batches
            for row in zip(*(batch.column(name).to_pylist() for name in names)))
    for place, members in groupby(rows, lambda row: (row["tree"], row["block"])):
        yield place, list(members)


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


NODES = "tree string, pos long, size long, node string"
NODE_TYPES = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("size", pa.int64()), ("node", pa.string())])
PATHS = "tree string, pos long, above array<string>, subroot string"
PATH_TYPES = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("above", pa.list_(pa.string())),
                        ("subroot", pa.string())])


def _levels(spark: SparkSession, nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of all trees at every third level; the last has none but roots."""
    def grow(batches):
        def tops():
            for (tree, block), rows in _blocks(batches, ["tree", "block", "size", "node"]):
                done = Block([r["node"] for r in rows], rows[0]["size"], fanout)
                yield tree, block, done.size, done.top
        return _in_batches(tops(), NODE_TYPES)

    levels = [nodes]
    while levels[-1].where("size > 1").head(1):
        open_nodes = _in_blocks(levels[-1].where("size > 1"), fanout)
        levels.append(staged(spark, open_nodes.repartition("tree", "block").sortWithinPartitions(
            "tree", "block", "pos").mapInArrow(grow, NODES), "tree-level"))
    return levels


def _in_blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / fanout ** BLOCK_LEVELS).cast("long"))


def _with_paths(nodes: DataFrame, paths: DataFrame, fanout: int) -> DataFrame:
    """Nodes and, before those of each block, the path from the block's top to the root."""
    rows = _in_blocks(nodes, fanout).unionByName(
        paths.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), "above", "subroot"),
        allowMissingColumns=True)
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _roots(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    return nodes.where("size = 1").select("tree", "pos").join(tops, "tree").select(
        "tree", "pos", "above", "subroot")


def _paths(spark: SparkSession, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """For each node of the first level, the siblings of all nodes above it.

    ``tops`` has the same for the root of each tree.
    """
    def climb(batches):
        def paths():
            for (tree, _), (top, *rows) in _blocks(batches, ["tree", "block", "pos", "size", "node", "above", "subroot"]):
                block = Block([r["node"] for r in rows], rows[0]["size"], fanout)
                for at, row in enumerate(rows):
                    own = [side for pair in block.siblings(at) for side in pair]
                    yield tree, row["pos"], own + top["above"], top["subroot"]
        return _in_batches(paths(), PATH_TYPES, 256)

    found = None
    for nodes in reversed(levels):
        here = _roots(nodes, tops)
        if found is not None:
            here = here.union(_with_paths(nodes.where("size > 1"), found, fanout).mapInArrow(climb, PATHS))
        found = staged(spark, here, "tree-paths")
    return found


def manifest(spark: SparkSession, rows: DataFrame, columns: Sequence[str], *, id_column: str, group_column: str,
             changed: dict[str, Column] | None = None, fanout: int = 16) -> DataFrame:
    """The hash tree of a dataset: each row's leaf, proof and the roots above it.

    ``columns`` are hashed in the given order.  The leaves of each value of
    ``group_column`` are ordered by ``id_column``, nulls first, and rows of
    equal id by their digests; groups by their name in UTF-8, null first.  While
    several nodes remain, every ``fanout`` of them (the last run may be shorter,
    even one) become one; a lone leaf is its group's root.

    ``changed`` gives columns as another copy of the data holds them.  The root
    is then computed again for each row with only that row changed.

    Returns the id, ``leaf``, ``subroot`` (the group's root), ``root``,
    ``proof_sha256`` (the hash of all siblings on the way to the root, from the
    leaf upwards and left to right), ``folded_root`` and ``verified`` (whether
    it equals the root).  Repeated rows are leaves of their own, any column may
    be null, and an empty table has no rows and no root.
    """
    values = {c: F.col(c) for c in columns}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"), leaf_digest(list(values.values())).alias("node"),
        leaf_digest(list((values | (changed or {})).values())).alias("other"))
    leaves = _placed(spark, leaves, ["id", "node"])
    levels = _levels(spark, leaves, fanout)
    subroots = levels[0].where("size = 1").select("tree", "node")
    for nodes in levels[1:]:
        subroots = subroots.union(nodes.where("size = 1").select("tree", "node"))

    groups = _placed(spark, subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    upper = _levels(spark, groups, fanout)
    root = upper[-1].select("node").first()
    root = root and root[0]
    above = _paths(spark, upper, spark.createDataFrame([("", [], None)], "tree string, above array<string>, subroot string"),
                   fanout)
    tops = staged(spark, groups.select("pos", F.col("name").alias("tree"), F.col("node").alias("subroot")).join(
        above.select("pos", "above"), "pos").select("tree", "above", "subroot"), "tree-tops")
    paths = _roots(leaves, tops)
    if len(levels) > 1:
        paths = paths.union(_paths(spark, levels[1:], tops, fanout))

    def prove(batches):
        def proofs():
            for _, (top, *rows) in _blocks(batches, ["tree", "block", "size", "node", "other", "row", "above", "subroot"]):
                block = Block([r["node"] for r in rows], rows[0]["size"], fanout)
                outer = top["above"]
                states, upper_siblings = [sha256(left.encode()) for left in outer[::2]], "".join(outer).encode()
                for at, row in enumerate(rows):
                    proof = sha256("".join(side for pair in block.siblings(at) for side in pair).encode())
                    proof.update(upper_siblings)
                    value = block.folded(at, row["other"])
                    for state, right in zip(states, outer[1::2]):
                        state = state.copy()
                        state.update((value + right).encode())
                        value = state.hexdigest()
                    yield row["row"], row["node"], top["subroot"], root, proof.hexdigest(), value, value == root
        return _in_batches(proofs(), PROOF_TYPES)

    id_type = leaves.schema["id"].dataType.simpleString()
    results = _with_paths(leaves.withColumn("row", F.col("id").cast("string")).drop("id"), paths, fanout).mapInArrow(
        prove, PROOFS)
    return results.select(F.col("id").cast(id_type).alias(id_column), *results.columns[1:])


PROOF_TYPES = pa.schema([(name, pa.string()) for name in (
    "id", "leaf", "subroot", "root", "proof_sha256", "folded_root")] + [("verified", pa.bool_())])
PROOFS = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
