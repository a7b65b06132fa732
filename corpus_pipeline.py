"""Turn raw documents into packed training sequences.

Low-quality documents go first, then exact copies, then near-duplicates;
personal data is replaced in what is left, and the texts are packed into token
sequences. Each stage takes ``(spark, docs, path)``, with ``path`` the table
folder that holds the labels, and works on all that its predecessor kept. All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.llm import exact_dedup, jobs, pii, simhash
from souk.llm.scratch import limit_batches, written


def keep_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    limit_batches(spark)
    return jobs.keep_good_documents(docs, spark.read.parquet(f"{path}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of equal texts."""
    limit_batches(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    limit_batches(spark)
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    limit_batches(spark)
    return pii.redact(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    limit_batches(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents of a table folder; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, path), name)
    return docs
