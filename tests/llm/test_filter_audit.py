"""The audit of filter orders against running every order."""

import re
from itertools import permutations

from taxilake.llm import jobs
from taxilake.llm.filter_audit import packed_outcomes, unpacked
from tests.llm.texts import corpus


def failures(rows):
    for doc, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)}
        yield doc, part or "", {name for name, yes in failed.items() if yes}


def expected(rows, good, toxic):
    judged, out = list(failures(rows)), {}
    for part in {p for _, p, _ in judged}:
        docs = [(doc, failed) for doc, p, failed in judged if p == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shares[name] += len(gone)
                fails = sum(name in failed for _, failed in docs)
                out[part, order, step] = [len(left), len(gone), fails - len(gone),
                                          sum(failed == {name} for _, failed in docs),
                                          sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    return {place: tuple(counts) for place, counts in out.items()}


def test_audit_equals_running_every_order(spark, tmp_path):
    texts = [r[1] for r in corpus()]
    long = " ".join(f"word{i}" for i in range(250))
    texts += [long, long, long + " | #", long + " | #", long.upper(), "a b " * 150, "A" * 3 + " b" * 150, "", None]
    rows = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts)]
    rows += [(2, long, "web"), (None, long, "web"), (None, long, "web")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, len(texts), 2)] + [(3, 1, None), (None, 1, 1), (5, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = jobs.filter_interactions(spark, str(tmp_path)).collect()
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, bad in labels if bad == 1 and d is not None}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected(rows, good, toxic)
    assert len(found) == 600 * 3


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.filter_interactions(spark, str(tmp_path)).count() == 0


def test_counts_of_any_size_stay_in_their_fields():
    total = (2**63 - 1) * packed_outcomes("ABCDE")[31]
    assert set(unpacked(total, 600).tolist()) == {0, 2**63 - 1}
    assert (unpacked(total, 600).reshape(120, 5)[:, 0] == 2**63 - 1).all()
