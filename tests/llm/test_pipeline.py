"""The corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_stages_keep_clean_documents_once(spark, scratch_dir):
    clean = [prose(150, s, 5000) for s in range(40)]
    copies = [clean[0], clean[1].replace(" ", "\n"), clean[2] + " password: hunter2hunter2"]
    texts = clean + copies + odd_texts()
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(40)) - {0, 1} <= set(left) and len({0, 40} & set(left)) == 1 and len({1, 41} & set(left)) == 1
    assert all("hunter2" not in t for t in left.values())
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_go_where_ids_repeat_or_are_missing(spark, scratch_dir, stage):
    a, b, c, d = (prose(100, s, 5000) for s in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (5, a, "x"), (5, b, "x"), (None, b, "x"), (None, c, "x"), (None, c, "x"), (7, d, None), (7, None, "x"), (8, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    left = [(r.doc_id, r.text) for r in stage(spark, docs, scratch_dir).collect()]
    assert len(left) == len(set(left)) and set(left) == {(1, a), (5, b), (None, c), (7, d), (7, None)}
    assert stage(spark, docs.limit(0), scratch_dir).columns == docs.columns
