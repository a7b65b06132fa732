"""Call-log ingestion as a stream: typed command tables, quarantine and per-route counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources import calls as K
from souk.sources.schemas import SCHEMAS
from souk.streaming.runtime import call_stream, new_calls, read_batches, run_folder, run_to_end

_SUMMARY = "route string, calls long, copies long, malformed long"


def ingest_call_stream(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = None,
                       glob: str | None = "api_calls*.parquet") -> str:
    """Land the call log from a stream: row counts, one command table per route and the quarantine.

    Each micro-batch first lands its new calls by route, so a command table
    reads only its own route's calls. Started again on the same ``out``, the
    stream goes on behind the last finished batch; a batch that was cut off is
    written anew.
    """
    out = out or run_folder(spark, "call-ingest")
    names = {route: K.command_table_name(route) for route in K.PAYLOAD_FIELDS}
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.coalesce("route", F.lit(""))]

    def land(batch: DataFrame, batch_id: int) -> None:
        def write(frame: DataFrame, name: str, *partitions: str) -> None:
            frame.write.mode("overwrite").partitionBy(*partitions).parquet(f"{out}/{name}/batch_id={batch_id}")

        write(batch.groupBy("route").agg(F.count(F.lit(1)).alias("rows")), "arrivals")
        fresh = new_calls(spark, batch, batch_id, out, "calls").select(*K.CALL_COLUMNS)
        write(fresh.withColumn("command_table", F.coalesce(table, F.lit("none"))), "calls", "command_table")
        landed = spark.read.schema(f"{_ddl()}, command_table string").parquet(f"{out}/calls/batch_id={batch_id}")
        for route, name in names.items():
            write(K.command_table(landed.where(F.col("command_table") == name), route), f"commands/{name}")
        write(K.quarantine(landed), "quarantine")

    log = call_stream(spark, folder, files_per_batch=files_per_batch, glob=glob)
    run_to_end(log.writeStream.foreachBatch(land).option("checkpointLocation", os.path.join(out, "_checkpoint")))
    return out


def _ddl() -> str:
    return ", ".join(f"{c} {SCHEMAS['api_calls'][c].dataType.simpleString()}" for c in K.CALL_COLUMNS)


def landed_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per route: distinct calls landed, copies seen and malformed calls quarantined."""
    none = F.lit(0).cast("long")
    arrivals = read_batches(spark, out, "arrivals")
    if arrivals is None:
        return spark.createDataFrame([], _SUMMARY)
    counts = arrivals.select("route", none.alias("calls"), "rows", none.alias("malformed"))
    for route in K.PAYLOAD_FIELDS:
        commands = read_batches(spark, out, f"commands/{K.command_table_name(route)}")
        counts = counts.union(commands.groupBy().count().select(F.lit(route), "count", none, none))
    malformed = (F.col("reason") != K.UNKNOWN_ROUTE).cast("long")
    counts = counts.union(read_batches(spark, out, "quarantine").select("route", none + 1, none, malformed))
    return counts.groupBy("route").agg(
        F.sum("calls").alias("calls"), (F.sum("rows") - F.sum("calls")).alias("copies"),
        F.sum("malformed").alias("malformed"),
    ).where("calls > 0")
