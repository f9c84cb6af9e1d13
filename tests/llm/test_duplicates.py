"""Near-duplicate groups and repeated passages against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from taxilake.llm.components import connected_components
from taxilake.llm.near_duplicates import near_duplicates, without_near_duplicates
from taxilake.llm.repeats import OFTEN_CELLS, SLICE_BITS, _merged_slices, suspected_windows, without_repeats
from taxilake.llm.shingles import shingle_sets
from tests.llm.texts import corpus, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected_groups(rows):
    sets = [(row[0], shingles(row[1])) for row in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None)
             for g in group}
    return sorted(((d, len(s), least[g]) for (d, s), g in zip(sets, group)), key=str)


def test_groups_equal_brute_force(spark):
    found = near_duplicates(spark, frame(spark)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == \
        expected_groups(corpus())
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_chain_of_near_copies_is_one_group(spark):
    """Each text is near the next only, and the ends have little in common."""
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[10 * i:10 * i + 100]), None, None, None) for i in (3, 0, 7, 1, 5, 2, 4, 6)]
    assert {r.component_id for r in near_duplicates(spark, frame(spark, rows)).collect()} == {0}
    kept = without_near_duplicates(spark, frame(spark, rows)).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(0, rows[1][1])]


def test_repeated_rows_are_kept_once(spark):
    words = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(1, words[0]), (1, words[0]), (2, words[0]), (3, words[1]), (3, words[2]), (None, words[3]), (None, words[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _id string")
    assert sorted(map(tuple, without_near_duplicates(spark, docs).collect()), key=str) == sorted(
        {(*r, "x") for r in rows if r[0] != 2}, key=str)


def test_texts_are_filtered_before_they_are_shuffled(spark):
    docs = frame(spark).repartition(3)
    classes = spark.createDataFrame([(1, b"n")], "doc_id long, node binary")
    plan = shingle_sets(docs, classes, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("MapInArrow") < plan.index("getbit")


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(spark, edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def expected_cuts(rows, window):
    docs = {(r[0], r[1]): WORD.findall(r[1] or "") for r in rows}
    order = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0))
    first, out = {}, {}
    for doc in order:
        for at in range(len(docs[doc]) - window + 1):
            first.setdefault(tuple(docs[doc][at:at + window]), (doc, at))
    for doc, words in docs.items():
        covered = {at + k for at in range(len(words) - window + 1) for k in range(window)
                   if first[tuple(words[at:at + window])] != (doc, at)}
        out[doc] = [w for i, w in enumerate(words) if i not in covered]
    return sorted(((r[0], len(docs[r[0], r[1]]), out[r[0], r[1]]) for r in rows), key=str)


def test_open_classes_meet_in_small_blocks(spark):
    chance, base, rows = random.Random(6), [f"w{i}" for i in range(80)], []
    for _ in range(60):
        words = list(base)
        for _ in range(chance.randint(0, 6)):
            words[chance.randrange(80)] = f"new{chance.random()}"
        rows.append((len(rows), " ".join(words), None, None, None))
    found = near_duplicates(spark, frame(spark, rows), block_rows=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected_groups(rows)


@pytest.mark.parametrize("sketch_bits, often", [(20, 20_000), (22, 20_000), (20, 2)])
def test_cuts_equal_brute_force(spark, sketch_bits, often):
    found = without_repeats(spark, frame(spark), sketch_bits=sketch_bits, often=often).collect()
    assert sorted(((r.doc_id, r.n_words, WORD.findall(r.text or "")) for r in found), key=str) == \
        expected_cuts(corpus(), 20)
    assert all(r.n_removed == r.n_words - len(WORD.findall(r.text or "")) for r in found)
    assert {r.path for r in found} == {"own", None}


def test_windows_around_a_common_line_are_spread(spark):
    line = " ".join(f"common{i}" for i in range(18))
    side = lambda doc, part: " ".join(f"{part}{doc}x{i}" for i in range(15))
    rows = [(n, n, f"{side(n, 'a')} {line} {side(n, 'b')}") for n in range(600)]
    found = suspected_windows(
        spark, spark.createDataFrame(rows, "doc_id long, text_key long, text string"), window=20, gram=10,
        sketch_depth=2, sketch_bits=20, often=100, group_windows=300).collect()
    windows = Counter()
    for r in found:
        windows[r.group] += len(r.starts) // 4
    assert windows.total() >= 600 and max(windows.values()) < windows.total() / 5


def test_list_of_frequent_anchors_is_bounded():
    """Every cell is seen 16 times, and one of them 4,096 times more."""
    cells = np.arange(1 << SLICE_BITS, dtype=np.uint32) | np.uint32(4 << SLICE_BITS)
    more = np.array([77 | 12 << SLICE_BITS], np.uint32)
    batch = pa.RecordBatch.from_pydict({"cells": [cells.tobytes(), more.tobytes()]})
    for often, listed in ((2, [77 + (3 << SLICE_BITS)]), (5_000, [])):
        merged, = _merged_slices(often)((pa.scalar(3),), iter([batch]))
        assert np.frombuffer(merged["often"][0].as_py(), np.int64).tolist() == listed
    assert OFTEN_CELLS < 1 << SLICE_BITS


def test_white_space_between_kept_words_stays(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f"{passage}", None, None, None), (2, f" a\n\nb {passage}\nc\td ", None, None, None)]
    texts = {r.doc_id: r.text for r in without_repeats(spark, frame(spark, rows), sketch_bits=20).collect()}
    assert texts == {1: passage, 2: " a\n\nb c\td "}


def test_empty_tables(spark):
    assert near_duplicates(spark, frame(spark, [])).count() == 0
    assert without_repeats(spark, frame(spark, []), sketch_bits=20).count() == 0
