"""Jobs over the corpus tables in a data folder.

Each takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``, runs one operator with its usual
settings over a whole table, and returns one row for each input row (for
packing, one for each piece) with digests in place of long texts.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import (contamination, filter_audit, html_text, licenses, manifest, near_duplicates, ngram_join,
                          packing, quality, repeats, token_counts, url_filter, warc)

#: Listed parts of the web and what to do with their pages.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licenses.with_licences(table(spark, folder, "documents")).select(
        "doc_id", "licences", "licence_sentences")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all document pieces in sequences of 2048 tokens."""
    return packing.packed_sequences(spark, table(spark, folder, "documents"),
                                    tokenizer("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document left after passages seen before are cut."""
    cut = repeats.without_repeats(spark, table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds 4096 of them."""
    return token_counts.with_token_counts(
        spark, table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, rule bits and verdict of each document."""
    return quality.with_ledger(table(spark, folder, "documents")).select(
        "doc_id", *quality.MEASURES, "failures",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to."""
    return near_duplicates.near_duplicates(spark, table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.with_main_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Which pages to keep by their URLs, given a small table of labelled URLs."""
    return url_filter.with_verdict(table(spark, folder, "pages"), url_filter.train(labelled),
                                   URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as read back from the archives written for them."""
    return warc.archived(spark, table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = contamination.with_contamination(spark, table(spark, folder, "documents"),
                                             table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    masks = filter_audit.failure_masks(spark, table(spark, folder, "documents"))
    return filter_audit.interaction_audit(masks, table(spark, folder, "labels"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share at least 85 percent of their four-word sequences."""
    return ngram_join.similar_documents(spark, table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree of all documents, checked against a copy that lower-cases a fifth of the texts."""
    lowered = F.when(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0,
                     F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    return manifest.manifest(spark, table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                             id_column="doc_id", group_column="source", changed={"text": lowered})
