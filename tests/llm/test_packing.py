"""Packed sequences against the tokenizer library, and the packing search."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from taxilake.llm.packing import best_fit, evolve, fewest_sequences, packed_sequences
from tests.llm.texts import corpus, frame


def test_pieces_and_places(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc, text, *_ in corpus():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 512 or 512, len(ids) + 1, 512)]
        expected += [(doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = packed_sequences(spark, frame(spark), path, capacity=512, island_pieces=20).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    held = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 512
    assert packed_sequences(spark, frame(spark, []), path).count() == 0


def test_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f"a{' ' * 1_200_000}b", "\n" * 1_200_000]
    found = packed_sequences(spark, frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert sum(r.length for r in found if r.doc_id == i) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1


def test_search_reaches_the_bound_where_best_fit_does_not():
    chance = random.Random(3)
    lengths = [chance.randint(150, 500) for _ in range(60)]
    falling = sorted(range(60), key=lengths.__getitem__, reverse=True)
    greedy, found = best_fit(falling, lengths, 1000), evolve(lengths, 1000, generations=300)
    assert sorted(i for s in found for i in s) == list(range(60))
    assert all(sum(lengths[i] for i in s) <= 1000 for s in found)
    assert fewest_sequences(np.array(lengths), 1000) == len(found) == len(greedy) - 1


def test_patterns_from_elsewhere_are_filled():
    """Triples that fill a sequence exactly are hard to find, but easy to copy."""
    chance, lengths = random.Random(3), []
    for _ in range(15):
        one, two = chance.randint(260, 330), chance.randint(260, 330)
        lengths += [one, two, 1000 - one - two]
    patterns = [lengths[i:i + 3] for i in range(0, 45, 3)]
    assert len(evolve(lengths, 1000, generations=0)) > 15
    assert len(evolve(lengths, 1000, patterns, generations=0)) == 15
