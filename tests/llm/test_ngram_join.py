"""Documents linked by common word sequences, against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from taxilake.llm.ngram_join import first_values, similar_documents
from taxilake.llm.prefix_tree import PrefixTree
from tests.llm.texts import corpus, frame


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def expected(rows, percent):
    sets = [shingles(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)


def variants():
    """Families of texts that differ in a few words, all with one common line."""
    chance = random.Random(5)
    line, rows = " ".join(f"common{i}" for i in range(12)), []
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(chance.choice([8, 60, 150]))]
        for _ in range(12):
            words = list(base)
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = f"new{chance.random()}"
            rows.append((len(rows), " ".join(words) + f"\n{line}", None, None, None))
    return rows


@pytest.mark.parametrize("block_sets", [1024, 4])
def test_groups_equal_all_pairs(spark, block_sets):
    rows = corpus() + [(100 + r[0], *r[1:]) for r in variants()]
    found = similar_documents(spark, frame(spark, rows), block_sets=block_sets).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, 85)


def test_empty_table(spark):
    assert similar_documents(spark, frame(spark, [])).count() == 0


def test_similar_sets_share_enough_first_values():
    chance = random.Random(2)
    for _ in range(3000):
        universe = chance.sample(range(1000), chance.randint(1, 120))
        a, b = (sorted(v for v in universe if chance.random() > 0.06) for _ in "ab")
        if a and b and 100 * len({*a} & {*b}) >= 85 * len({*a} | {*b}):
            (n, need), (m, other) = first_values(len(a), 85), first_values(len(b), 85)
            assert len({*a[:n]} & {*b[:m]}) >= max(need, other)


def test_tree_finds_a_link_to_every_similar_group():
    chance = random.Random(4)
    base = [sorted(chance.sample(range(300), 40)) for _ in range(5)]
    sets = [np.array(sorted({v for v in chance.choice(base) if chance.random() > 0.05} | {chance.randrange(300)}))
            for _ in range(80)]
    similar = lambda a, b: 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})
    for own in sets:
        tree = PrefixTree(sets, list(range(80)), 80)
        found = tree.links(own, "own", np.zeros(300, np.int8))
        assert sorted(found) == [i for i, other in enumerate(sets) if similar(own.tolist(), other.tolist())]


def test_connected_but_unlike_texts_are_not_all_compared(spark, monkeypatch):
    """Texts of which only neighbours share n-grams are connected in chains; a
    set must not meet a whole chain for that."""
    from taxilake.llm import ngram_join

    steps, staged = {}, ngram_join.staged
    monkeypatch.setattr(ngram_join, "staged", lambda spark, rows, purpose: steps.setdefault(
        purpose, staged(spark, rows, purpose)))
    word = lambda n: f"link{n}"
    # Made up for the test: each text shares 15 of its 17 four-word sequences with the next one.
    rows = [(n, " ".join(word(w) for w in range(n * 2, n * 2 + 20)), None, None, None) for n in range(60)]
    found = similar_documents(spark, frame(spark, rows), block_sets=4).collect()
    assert all(r.component_id == r.doc_id for r in found)
    chains, met = ([r["count"] for r in steps[name].groupBy("main").count().collect()]
                   for name in ("near-classes", "open-sets"))
    assert max(chains) > 30 and 0 < max(met) < 20
