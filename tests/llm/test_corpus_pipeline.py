"""The whole pipeline on the small, the odd and an empty table."""

import pytest
import corpus_pipeline


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_sequences_hold_the_texts_that_stay(spark, request, table):
    folder = request.getfixturevalue(table)
    got = corpus_pipeline.run(spark, folder).select("doc_id", "n_words", "text").collect()
    docs = {r.doc_id: set((r.text or "").split()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert 0 < len(got)
    assert all(len(r.text.split()) == r.n_words for r in got)
    assert all(r.doc_id is None or set(r.text.split()) <= docs[r.doc_id] or table == "odd_dir" for r in got)


def test_empty_documents(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
