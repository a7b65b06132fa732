"""Jobs over a table folder: each runs one operator on a whole table and digests what it made.

Digests make results comparable without moving texts: SHA-256 and CRC-32 over
ids, spans or texts in a fixed order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import (
    bpe, exact_dedup, lexical_search, packing, pii, quality, secret_scan, simhash, token_files, toxicity, vector_links,
)
from souk.llm.scratch import limit_batches, new_folder, written

SEQUENCE_LENGTH = 2048


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{path}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(doc_id: str, of: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def _span_report(docs: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Per document: spans of each base kind, a digest of these and the list of all spans in ``found``."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return docs.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(joined(of_kind(*base_kinds)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Spans of personal data in every document: numbers per kind, all spans, and a digest of the basic kinds."""
    docs = _table(spark, path, "documents").select("doc_id", pii.pii_spans("text").alias("found"))
    return _span_report(docs, pii.BASE_KINDS)


def secrets(spark: SparkSession, path: str) -> DataFrame:
    """Credentials in every document: numbers per kind, all spans, and a digest of the basic kinds."""
    docs = _table(spark, path, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    return _span_report(docs, tuple(rule.kind for rule in secret_scan.BASE_RULES))


def exact_copies(spark: SparkSession, path: str) -> DataFrame:
    """The document kept of each group of equal texts, for every document."""
    found = exact_dedup.find_copies(_table(spark, path, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def byte_pair_round_trip(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of ids and decoded text."""
    file = _tokenizer("byte_bpe_50k.json", tokenizers)
    ids = _table(spark, path, "documents").select("doc_id", bpe.encode("text", file).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", file), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all documents are packed into sequences."""
    return pack_documents(_table(spark, path, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with their sequence, offset and a checksum of their ids."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json", tokenizers), 1, SEQUENCE_LENGTH)
    stored = written(pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                                   "doc_tokens"), "pieces")
    return packing.pack(stored, SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents outside the held-out fifth."""
    docs = _table(spark, path, "documents")
    labelled = _table(spark, path, "labels").where(_remainder("doc_id", 5) != 0)
    model = toxicity.fit(labelled, docs)
    scored = docs.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"),
                         toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def linked_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    found = vector_links.link_vectors(_table(spark, path, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def token_file_index(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and read each document's place, size and checksum back from them."""
    folder = new_folder(spark, "token-files")
    docs = _table(spark, path, "documents")
    token_files.write_token_files(docs, folder, _tokenizer("word_bpe_49k.json", tokenizers), 2, length=SEQUENCE_LENGTH)
    return token_files.read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def _quality_model(statistics: DataFrame, labels: DataFrame) -> quality.Discriminant | None:
    """Model of the labelled documents outside the held-out third."""
    known = labels.where(_remainder("doc_id", 3) != 1).select("doc_id", "quality")
    return quality.fit(statistics.join(known, "doc_id"), "statistics", "quality")


def _document_statistics(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", quality.text_statistics("text").alias("statistics")), "text-statistics")


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document."""
    rows = _document_statistics(_table(spark, path, "documents"))
    model = _quality_model(rows, _table(spark, path, "labels"))
    scored = rows.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"),
                         quality.score("statistics", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the quality model rejects; texts stay where they are, only statistics move."""
    model = _quality_model(_document_statistics(docs), labels)
    return docs.where(quality.score(quality.text_statistics("text"), model) >= 0.5)


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, path, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def matching_documents(spark: SparkSession, path: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item's words."""
    hits = lexical_search.search(_table(spark, path, "documents"), _table(spark, path, "benchmark"), 50)
    return hits.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
