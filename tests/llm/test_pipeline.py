"""The corpus pipeline over a small documents table."""

import corpus_pipeline
from tests.llm.texts import corpus


def test_stages_keep_columns_and_pack_what_is_left(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(d, t, "xx", "s", len(t or "")) for d, t, *_ in corpus()], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    item = " ".join(corpus()[15][1].split()[:400])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == [(c, "bigint" if c in ("doc_id", "n_chars") else "string") for c in docs.columns]
        rows = docs.collect()
        assert all(r.n_chars == len(r.text) for r in rows)
        kept.append({r.doc_id for r in rows})
    assert {0, 15} < kept[0] and not kept[0] & {6, 7, 8, 9, 10, 13}
    assert 0 in kept[1] and not kept[1] & {1, 2, 3}
    assert 15 in kept[2] and 15 not in kept[3]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[3]
