"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.staging import staged
from taxilake.operators.components import larger_to_smallest, smaller_to_smallest


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``edges`` has two columns of one orderable type.  The links are rewired
    to the smallest neighbour, from both sides in turn, until every component
    is a star around its smallest node.  That takes a few rounds even for
    long chains.  A node's neighbours are only ever reduced to their minimum,
    never gathered, so nodes with very many links are no burden.

    Returns ``node`` and ``root``, without nodes that have no links; links of
    a node to itself are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = staged(spark, edges.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = mark
        current = staged(spark, smaller_to_smallest(larger_to_smallest(current)), "links")
