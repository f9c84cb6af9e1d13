"""Turns the raw ``documents`` table into packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns, changed or fewer; the last returns where each piece of
each document lies in the training sequences.  Stages are joined by Parquet
tables, so a stopped run loses one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import contamination, near_duplicates, packing, quality, repeats
from taxilake.llm.jobs import table, tokenizer
from taxilake.llm.staging import staged


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again where it exists."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.with_ledger(docs.select("*", F.struct(*docs.columns).alias("_row")))
    return judged.where(quality.passes("v1")).select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_duplicates.without_near_duplicates(spark, docs)


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen before; those with nothing left go."""
    cut = repeats.without_repeats(spark, docs)
    return _documents(cut.where("n_removed = 0 or n_removed < n_words"), docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give benchmark questions or answers away."""
    rows = docs.select("*", F.struct(*docs.columns).alias("_row"))
    return contamination.with_contamination(spark, rows, table(spark, sf_dir, "benchmark")).where(
        "not contaminated").select("_row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the documents' tokens lie in training sequences."""
    return packing.packed_sequences(spark, docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_texts),
    ("near-duplicates", one_of_each),
    ("repeated passages", unrepeated),
    ("benchmark contamination", uncontaminated),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
