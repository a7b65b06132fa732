"""Exact deduplication with stateful streaming.

A feed of (id, digest, locator) rows streams through an aggregation keyed by
digest. Its state is kept on disk by RocksDB and never expires: per digest the
number of rows and the largest id with its content locator (the source file).
Copies are summed inside each task before they are shuffled, so a text that a
third of all rows share loads no single task.

A digest that was hit more than once is checked on full bytes: rows of such
digests are grouped by their whole normalised text. Texts that only share a
digest are told apart there.

Texts are equal when identical after lower-casing A-Z; NULL counts as empty.
The row with the largest id of a group stays. Rows that repeat both id and
text count as copies and are marked alike; ``drop_copies`` leaves one of them.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.rows import drop_rows, may_be_in
from souk.llm.scratch import new_folder, written

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLASSES = "digest binary, group_size long, keep_id long, locator string"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; NULL becomes empty.

    ``lower`` is the faster way, but right only for texts whose letters are all ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_classes(feed: DataFrame, checkpoint: str, out: str) -> None:
    """Run a streaming feed (id, digest, locator) to its end; changed classes are appended to ``out`` per batch.

    Started again on the same ``checkpoint``, it goes on with the state it left.
    """
    kept = F.max(F.struct("id", "locator")).alias("kept")
    classes = feed.groupBy("digest").agg(F.count("*").alias("group_size"), kept).select(
        "digest", "group_size", F.col("kept.id").alias("keep_id"), F.col("kept.locator").alias("locator"))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = classes.writeStream.outputMode("update").foreachBatch(land).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _stream_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Without this every partition's store reserves megabytes of disk, however few digests it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def find_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), ascii_lower(F.col(text_col)).alias("text"))
    digests = texts.select("id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("locator"))
    folder = new_folder(spark, "copies")
    digests.write.parquet(f"{folder}/feed")
    feed = spark.read.schema(digests.schema).parquet(f"{folder}/feed")
    stream = _stream_session(spark).readStream.schema(digests.schema).parquet(f"{folder}/feed")
    update_classes(stream, f"{folder}/state", f"{folder}/classes")
    # Sizes and largest ids only grow, so the last state of a class is its maximum.
    landed = spark.read.schema(CLASSES + ", batch int").parquet(f"{folder}/classes")
    classes = landed.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max("keep_id").alias("keep_id"))
    # Stored, so that Spark can split the rows of one very common text over tasks when they meet their class.
    classes = written(classes, "classes")

    hits = classes.where("group_size > 1").select("digest")
    keyed = texts.select("id", "text", digest(F.col("text")).alias("digest"))
    exact = keyed.where(may_be_in(hits, "digest")(F.col("digest"))).join(hits, "digest", "left_semi").groupBy("digest", "text").agg(
        F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
    checked = written(exact.select("digest", sha256(F.col("text")).alias("full"), "group_size", "keep_id"), "checked")
    shared = written(checked.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")

    def result(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        joined = rows.join(groups, keys)
        return joined.select("id", "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), "digest")

    if shared.isEmpty():
        return result(feed, classes, ["digest"])
    apart = result(keyed.join(shared, "digest", "left_semi").withColumn("full", sha256(F.col("text"))), checked,
                   ["digest", "full"])
    return result(feed, classes.join(shared, "digest", "left_anti"), ["digest"]).union(apart)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text: one with the largest id. A NULL id is smaller than any other."""
    found = find_copies(docs, id_col=id_col, text_col=text_col).where("group_size > 1")
    return drop_rows(docs, F.col(id_col), sha256(ascii_lower(F.col(text_col))), found)
