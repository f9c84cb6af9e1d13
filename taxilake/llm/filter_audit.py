"""What each filter of a cleaning chain removes, in every order of the chain.

A document's failed filters make up a small bit mask, and the mask alone says
at which step of which order the document goes.  So every mask is mapped to one
wide integer with a 64-bit field for each step of all orders.  Documents are
counted by mask, and the integers, times these counts, are summed up per part
of the corpus: one addition counts all steps at once.  A field can't overflow
into the next, as no table has 2**63 rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.staging import staged
from taxilake.llm.words import UPPER, bounded_slices, utf8

#: Text filters by letter: what a document that fails has.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer distinct words than half of its words",
    "C": "more than 2 percent capital letters A to Z",
    "D": "one of the characters # $ % & * |",
    "E": "the text of a document with a smaller id",
}
MARKUP = b"#$%&*|"
COPY = 1 << list(FILTERS).index("E")


def text_failures(text: bytes, n_chars: int) -> int:
    """The bits of the filters A to D that a text fails."""
    words = text.split()
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, UPPER))) > 2 * n_chars) << 2
            | (len(text.translate(None, MARKUP)) < len(text)) << 3)


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        texts = [text or b"" for text in utf8(batch, "text")]
        chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(map(text_failures, texts, chars), pa.int32()),
             pa.array([xxhash.xxh3_128_digest(text) for text in texts], pa.binary())],
            ["doc_id", "part", "failures", "same"])


def failure_masks(spark: SparkSession, docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and the bits of all failed filters of each document.

    A null text is judged as an empty one, and a null part is the empty string.
    Rows without an id are no copies and have none; rows that share an id are
    no copies of each other.
    """
    judged = staged(spark, docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        "text").mapInArrow(_judge, "doc_id long, part string, failures int, same binary"), "judged")
    # The first id of each text is joined by text and id, so a text with very many copies isn't one key.
    firsts = judged.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["same", "doc_id"], "left").select(
        "doc_id", "part", F.col("failures").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("failures"))


def packed_outcomes(filters: str) -> list[int]:
    """For each mask of failed filters, an integer with a 1 in the fields of the steps that remove it.

    Fields are ordered by the filters' order, then by step.
    """
    steps = [(set(order[:at]), name) for order in permutations(filters) for at, name in enumerate(order)]
    outcomes = []
    for mask in range(1 << len(filters)):
        failed = {name for bit, name in enumerate(filters) if mask >> bit & 1}
        outcomes.append(sum(1 << 64 * field for field, (earlier, name) in enumerate(steps)
                            if name in failed and not failed & earlier))
    return outcomes


def unpacked(total: int, fields: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(8 * fields, "little"), "<i8")


AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def _auditor(filters: str):
    packed, size = packed_outcomes(filters), len(filters)
    orders = ["".join(order) for order in permutations(filters)]
    fields = size * factorial(size)
    at = np.array([[filters.index(name) for name in order] for order in orders])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "failures", "docs", "good", "toxic"]
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names)))
        for part, counts in groupby(rows, lambda row: row[0]):
            docs = good = toxic = total = 0
            fails, alone = [0] * size, [0] * size
            for _, mask, n, n_good, n_toxic in counts:
                total += n
                docs, good, toxic = docs + n * packed[mask], good + n_good * packed[mask], toxic + n_toxic * packed[mask]
                for bit in range(size):
                    fails[bit] += n * (mask >> bit & 1)
                    alone[bit] += n * (mask == 1 << bit)
            removed, good, toxic = (unpacked(t, fields).reshape(-1, size) for t in (docs, good, toxic))
            shares = np.array([removed[at == bit].sum() for bit in range(size)])
            columns = [total - removed.cumsum(axis=1), removed, np.array(fails)[at] - removed, np.array(alone)[at],
                       good, toxic, shares[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * fields), pa.array(np.repeat(orders, size).tolist()),
                 pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))),
                 *[pa.array(c.ravel().astype(np.int64)) for c in columns]],
                [c.split()[0] for c in AUDIT.split(", ")])
    return run


def interaction_audit(masks: DataFrame, labels: DataFrame, filters: Sequence[str] = tuple(FILTERS)) -> DataFrame:
    """The effect of every step of every order of the filters, per part.

    ``masks`` has ``doc_id``, ``part`` and ``failures``, whose bits follow
    ``filters`` (one letter each, seven at most).  ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` for some documents; a document is good or toxic
    if any of its labels says so.

    One row per part, order and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), good and toxic ones lost, and
    ``shapley``, what the filter removes in all orders together.  An empty
    table has no parts and gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"))
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "failures").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return counts.repartition("part").sortWithinPartitions("part").mapInArrow(_auditor("".join(filters)), AUDIT)
