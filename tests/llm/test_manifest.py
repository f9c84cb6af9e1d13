"""The hash tree of a dataset against a plain computation over lists."""

import zlib
from hashlib import sha256

from taxilake.llm import jobs
from taxilake.llm.manifest import Block, manifest
from pyspark.sql import functions as F

from tests.llm.texts import corpus

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def levels(nodes, fanout=16):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i:i + fanout]) for i in range(0, len(out[-1]), fanout)])
    return out


def siblings(tree, at, fanout=16):
    for nodes in tree[:-1]:
        start = at - at % fanout
        yield nodes[start:at], nodes[at + 1:start + fanout]
        at //= fanout


def expected(rows):
    """Results by (doc_id, leaf); every leaf is folded with all its siblings."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = levels([leaf(r) for r in groups[name]])
    upper = levels([trees[name][-1][0] for name in names])
    out = []
    for number, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            path = [*siblings(trees[name], at), *siblings(upper, number)]
            value = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])
                value = leaf((*row[:4], lowered))
            for left, right in path:
                value = digest([*left, value, *right])
            proof = digest(node for left, right in path for node in left + right)
            out.append((row[0], leaf(row), trees[name][-1][0], upper[-1][0], proof, value, value == upper[-1][0]))
    return sorted(out, key=str)


def test_manifest_equals_plain_computation(spark, tmp_path):
    texts = [r[1] for r in corpus()]
    rows = [(i, "hot", "en", i, f"Row {i}") for i in range(4500)]
    rows += [(10_000 + i, ["a", "é", None, "", "alone"][min(i % 4, 3)], None, len(t or ""), t) for i, t in enumerate(texts)]
    rows += [(20_000, "alone", "de", None, "Lone Leaf"), (None, "a", None, None, "No Id"), (None, "a", None, None, None), rows[4500]]
    rows += [(30_000 + i, f"source {i}", "en", 1, "Text") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in jobs.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == expected(rows)
    assert 100 < sum(not r[-1] for r in found) < len(found) / 2


def test_unchanged_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "s", "x"), (2, "s", "y")], "id long, grp string, root string")
    found = manifest(spark, docs, ["id", "root"], id_column="id", group_column="grp", fanout=2)
    assert found.columns[:3] == ["id", "leaf", "subroot"] and all(r.verified for r in found.collect())
    assert manifest(spark, docs.where("id > 2"), ["id"], id_column="id", group_column="grp").count() == 0


def test_folding_takes_up_the_state_before_a_child():
    nodes = [digest([str(i)]) for i in range(300)]
    block = Block(nodes, 300, 16)
    for at in (0, 15, 16, 299):
        assert block.folded(at, nodes[at]) == block.top == levels(nodes)[-1][0]
        assert block.folded(at, digest(["new"])) == levels(nodes[:at] + [digest(["new"])] + nodes[at + 1:])[-1][0]
