"""Counts a SentencePiece BPE model's tokens without tokenizing every word.

No piece of such a model holds a space after another character, so a text's
token count is the sum over its pre-tokens: a run of spaces and the
characters up to the next space.  Two tiers answer most of them:

1. a table of the lengths of frequent pre-tokens, the model's own whole-word
   pieces, broadcast once (its size is bounded by the vocabulary);
2. a cache in each worker for what the table lacks.

Only words new to a worker are encoded, and no pre-token is ever shuffled.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
PRE_TOKEN = re.compile(" +[^ ]*")


class PreTokenLengths(dict):
    """Token counts by pre-token; unknown ones are encoded and remembered."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int],
                 limit: int = 400_000, longest: int = 64) -> None:
        super().__init__(frequent)
        self.model, self.frequent = model, frequent
        self.limit, self.longest = limit, longest

    def __missing__(self, pre_token: str) -> int:
        count = len(self.model.encode(pre_token))
        if len(pre_token) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = count
        return count

    def total(self, text: str) -> int:
        if not text:
            return 0
        parts = text.replace(SPACE, " ").split(" ")
        if "" in parts:
            parts = [p[1:] for p in PRE_TOKEN.findall(" " + text.replace(SPACE, " "))]
        return sum(map(self.__getitem__, parts))


def frequent_lengths(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Token counts of the model's whole-word pieces, without their leading space."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:] and len(p) > 1]
    return dict(zip(words, map(len, model.encode(words)))) | {"": 1}


def with_token_counts(spark: SparkSession, docs: DataFrame, model_file: str, *,
                      limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model_file`` is a SentencePiece BPE model whose normalizer leaves texts
    as they are; any other model is refused.  It is read on the driver and
    sent to the tasks.  The counts are those of encoding the whole ``text``
    without begin and end tokens; strings that look like special tokens are
    ordinary text.  A null text counts as empty: 0 bytes, 0 tokens.  Other
    columns stay as they are; existing columns of the three names are replaced.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    odd = "  aﬁ ①\t　b  c "
    if model.normalize(odd) != SPACE + odd.replace(" ", SPACE):
        raise ValueError(f"{model_file} changes texts before it splits them")
    shared = spark.sparkContext.broadcast((data, frequent_lengths(model)))
    lengths: list[PreTokenLengths] = []

    @F.arrow_udf("long")
    def token_count(text: pa.Array) -> pa.Array:
        if not lengths:
            data, frequent = shared.value
            lengths.append(PreTokenLengths(
                sentencepiece.SentencePieceProcessor(model_proto=data), frequent))
        return pa.array([lengths[0].total(t.as_py() or "") for t in text], pa.int64())

    return docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")) \
        .withColumn("n_tokens", token_count("text")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
