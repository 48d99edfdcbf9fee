"""The co-trained quality classifier: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.llm.quality import document_quality, keep_good_documents, score_documents, train_quality_model
from tests.llm.odd_rows import SCHEMA, documents, sample_texts


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 4 <> 0"))
    rows = score_documents(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    rates = rows.groupBy(((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")).agg(F.avg(F.col("keep").cast("int")).alias("kept"))
    kept = {r.good: r.kept for r in rates.collect()}
    assert kept[True] > 0.95 and kept[False] < 0.1


def test_every_document_is_scored(spark, data_root):
    rows = document_quality(spark, f"{data_root}/odd")
    assert rows.count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, list(sample_texts().items()) + [(None, None), (1, "again")])
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert keep_good_documents(docs, model).collect() == docs.collect()
    empty = spark.createDataFrame([], SCHEMA)
    assert score_documents(empty, model).count() == keep_good_documents(empty, model).count() == 0
