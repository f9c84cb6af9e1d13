"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, n_words string, _id string, path string"


def corpus(seed=1):
    """Documents with copies, near copies, shared passages and odd rows.

    The extra columns have names that operators use themselves.
    """
    chance = random.Random(seed)
    words = [chance.choice("abcdefgh") * chance.randint(1, 3) + chance.choice(["", "é", "ñ", "Q"])
             + chance.choice("xyz") for _ in range(400)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    base, passage = text(120), text(30)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base.upper(), text(25) + "\n" + passage + "\n" + text(12),
             passage + "\t" + text(9), text(3), "one two", "one  two", "", None, " \n\t ", "word",
             "the same words " * 40, "x" * 50_000, text(6000), "<|endoftext|> \u2581 <s> 　 ﬁ \x85",
             "line a\nline a\n\nline b\nline a"]
    rows = [(i, t, "own", "own", "own") for i, t in enumerate(texts)]
    return rows + [rows[4], (None, text(40), None, None, None), (50, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, SCHEMA)
