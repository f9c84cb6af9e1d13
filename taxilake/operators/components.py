"""Connected components of a graph given as DataFrames.

Links are rewired to the smallest neighbour, from both sides in turn, until
every component is a star around its smallest node.  That takes a few rounds
even for long chains.  A node's neighbours are only ever reduced to their
minimum, never gathered, so nodes with very many links are no burden.

Each round's links are checkpointed to the session's checkpoint folder, so
the plan stays short however many rounds run and a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.session import storage_root


def larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour.

    Links run from the larger node ``a`` to the smaller ``b``.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(least, "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; component is the smallest id of
    its component.  ``vertices`` has ``id``; ``edges`` has ``src``, ``dst``
    (either direction is enough)."""
    storage_root(vertices.sparkSession)  # checkpoints need the shared folder
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    before, now = None, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    while now != before:
        links = smaller_to_smallest(larger_to_smallest(links)).checkpoint()
        before, now = now, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return vertices.join(links.select(F.col("a").alias("id"), "b"), "id", "left").select(
        "id", F.coalesce("b", "id").alias("component"))
