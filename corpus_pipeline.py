"""From raw documents to packed training sequences.

Low-quality and toxic documents go first, then near-duplicates, then passages that still
stand elsewhere; personal data is masked, and what is left is packed into sequences of
token ids. Every stage is written as Parquet and read again, so a lost run resumes from
files that all workers share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.packing import pack_documents
from pricelens.llm.personal_data import mask_personal_data, train_on_documents
from pricelens.llm.quality import keep_good_documents, train_quality_model
from pricelens.llm.similar_texts import keep_one_per_group
from pricelens.llm.substrings import drop_repeated_passages
from pricelens.session import new_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier trained on ``labels`` accepts."""
    return keep_good_documents(docs, train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return keep_one_per_group(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the 20-word passages that stand earlier in the corpus."""
    return drop_repeated_passages(docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    masked = mask_personal_data(docs, train_on_documents(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces with their ids and places in sequences of 2048 tokens."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeats),
    ("PII", mask_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``tables_dir``; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
