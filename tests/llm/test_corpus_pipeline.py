"""The whole corpus pipeline on small and odd tables."""

from __future__ import annotations

import corpus_pipeline
from pricelens.llm.packing import pack_documents
from pricelens.llm.substrings import drop_repeated_passages
from tests.llm.odd_rows import SCHEMA, documents, sample_texts


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, f"{data_root}/{folder}").cache()
            assert kept.dtypes == docs.dtypes, name
            assert docs.count() * 0.6 < kept.count() <= docs.count(), name
            docs = kept


def test_run_packs_what_is_left(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0) and len(r.token_ids) == 4 * r.length
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048 and len(fill) <= sum(fill.values()) / 2048 * 1.05 + 1


def test_unchanged_texts_stay_as_they_are(spark):
    docs = documents(spark, {1: "a  b\nc", 2: None, 3: ""})
    assert sorted(drop_repeated_passages(docs).collect(), key=lambda r: r.doc_id) == docs.collect()


def test_packing_odd_rows(spark):
    rows = pack_documents(documents(spark, list(sample_texts().items()) + [(None, None), (1, "again")])).collect()
    assert sum(r.length == 1 for r in rows) >= 3 and {r.doc_id for r in rows} == {None, *sample_texts()}
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
