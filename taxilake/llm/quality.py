"""Text quality rules kept as a ledger of bits.

Each text is measured once and every rule is judged once.  The outcome is one
number per document with a bit for each rule that failed.  Policies are masks
over these bits, so a new policy, or the question what a rule costs, needs
neither the texts nor the measurements again.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.rows import with_fields
from taxilake.llm.words import WordHashes, window_hashes

MEASURES = {"n_words": "words", "word_chars": "characters in words",
            "n_symbols": "characters of #*$%&|<>", "n_lines": "lines with a word",
            "n_dup_lines": "such lines equal to an earlier one",
            "n_repeat_words": "words in three-word windows that occur twice or more",
            "n_letters": "letters a-z and A-Z", "n_capitals": "letters A-Z"}

#: Rule by bit, from bit 0: a document fails where the condition holds.  New
#: rules go to the end, so that stored ledgers keep their meaning.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > n_letters",
    "short_words": "word_chars < 2 * n_words",
}
BASE = ("too_short", "repetitive")
#: Versioned policies: the rules that reject a document.
POLICIES = {"base": BASE, "v1": tuple(RULES)}

_SPACES, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + _CAPITALS.lower()


def measure(text: str | None, hashes: WordHashes) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = window_hashes(hashes.of(words), 3)
    _, group, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    if len(times) < len(windows):
        starts = np.flatnonzero(times[group] > 1)
        for step in range(3):
            repeated[starts + step] = True
    letters = len(raw) - len(raw.translate(None, _LETTERS))
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), int(repeated.sum()), letters,
            len(raw) - len(raw.translate(None, _CAPITALS)))


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger's document passes a policy."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def with_ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements of each ``text`` and ``failures``, the rules' bits.

    Null, empty and blank texts measure 0 throughout and fail ``too_short``.
    Other columns stay as they are; existing columns of these names are
    replaced.
    """
    hashes: list[WordHashes] = []

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in MEASURES)}>")
    def measured(text: pa.Array) -> pa.Array:
        if not hashes:
            hashes.append(WordHashes())
        rows = np.array([measure(t.as_py(), hashes[0]) for t in text], np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in rows.reshape(-1, len(MEASURES)).T], list(MEASURES))

    found = with_fields(docs, measured("text"), list(MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(RULES.values())]
    return found.withColumn("failures", sum(bits[1:], bits[0]))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those only it fails.

    One aggregation over the stored bits; ``rule``, ``failed``, ``only_this``.
    """
    rules, every = POLICIES[policy], mask(POLICIES[policy])
    held = F.col("failures").bitwiseAND(F.lit(every))
    sums = ledger.agg(*[F.struct(
        F.lit(rule).alias("rule"),
        F.count_if(held.bitwiseAND(F.lit(mask([rule]))) != 0).alias("failed"),
        F.count_if(held == mask([rule])).alias("only_this")).alias(rule) for rule in rules])
    return sums.select(F.inline(F.array(*rules)))
