"""Escrow release as a stream of holds.

Holds arrive when their payment is verified and mature 192 hours later. The
latest event time seen so far is the stream's clock. Each micro-batch adds its
holds to those still waiting, releases all that the clock has passed and leaves
the rest for the next batch. The waiting holds are a table in the run folder,
so they survive a restart, no store's holds meet in one task, and a hold that
arrives late or out of order is released with its batch.

Running totals per seller are summed over the landed releases in order of
maturity when they are read, so late holds correct the totals after them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.money import HOLD_HOURS
from souk.operators.sequence import sum_before
from souk.streaming.runtime import file_stream, run_folder, run_to_end

HOLD_STREAM_SCHEMA = (
    "seller_id string, order_id string, amount_cents long, available_us long, event_time timestamp"
)
WAITING_SCHEMA = "seller_id string, order_id string, amount_cents long, available_us long"


def _sweep(spark: SparkSession, out: str):
    """foreachBatch step: write waiting holds, the clock and the holds released by it, replacing a retry."""

    def part(name: str, batch_id: int) -> str:
        return os.path.join(out, name, f"batch_id={batch_id}")

    def sweep(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
        waiting = batch.where("order_id IS NOT NULL").select("seller_id", "order_id", "amount_cents", "available_us")
        if batch_id:
            before = spark.read.schema("clock_us long").parquet(part("clock", batch_id - 1)).first()[0]
            left = spark.read.schema(WAITING_SCHEMA).parquet(part("waiting", batch_id - 1))
            waiting = waiting.unionByName(left.where(F.col("available_us") > before))
            now = max(now, before)
        waiting.write.mode("overwrite").parquet(part("waiting", batch_id))
        spark.createDataFrame([(now,)], "clock_us long").write.mode("overwrite").parquet(part("clock", batch_id))
        due = spark.read.schema(WAITING_SCHEMA).parquet(part("waiting", batch_id)).where(F.col("available_us") <= now)
        due.write.mode("overwrite").parquet(part("releases", batch_id))

    return sweep


def hold_events(holds: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Holds shaped for the stream: exact cents and microsecond maturity."""
    return holds.select(
        "seller_id", "order_id", (F.col("amount") * 100).cast("long").alias("amount_cents"),
        F.unix_micros("available_at").alias("available_us"), F.col(created_col).alias("event_time"),
    )


def escrow_release_stream(spark: SparkSession, hold_folder: str, out: str | None = None,
                          files_per_batch: int | None = None) -> str:
    """Run the release stream over a folder of hold files; returns the run folder (releases under ``releases``)."""
    out = out or run_folder(spark, "escrow")
    holds = file_stream(spark, hold_folder, HOLD_STREAM_SCHEMA, files_per_batch or 1000)
    run_to_end(holds.writeStream.foreachBatch(_sweep(spark, out)).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")))
    return out


def stage_holds(spark: SparkSession, holds: DataFrame, folder: str, end: dt.datetime, parts: int | None = None) -> str:
    """Write hold events, and a row without a hold that moves the stream's clock to ``end``.

    A hold arrives when its payment is verified, which is 192 hours before it matures.
    """
    created = holds.withColumn("created_at", F.col("available_at") - F.make_dt_interval(F.lit(0), F.lit(HOLD_HOURS)))
    events = hold_events(created, "created_at")
    events = events.repartition(parts) if parts else events
    events.write.mode("error").parquet(os.path.join(folder, "holds"))
    tick = spark.createDataFrame([(None, None, 0, 0, end)], HOLD_STREAM_SCHEMA)
    tick.write.mode("error").parquet(os.path.join(folder, "clock"))
    return folder


def released_holds(spark: SparkSession, out: str, end: dt.datetime) -> DataFrame:
    """The stream's releases as money with running totals, up to the stream end."""
    landed = spark.read.parquet(os.path.join(out, "releases")).select(
        "order_id", "seller_id", (F.col("amount_cents") / F.lit(100)).cast("decimal(12,2)").alias("amount"),
        F.timestamp_micros("available_us").alias("available_at"))
    return released_to_date_batch(landed, end)


# Microseconds of maturity time per bucket when the batch form sums a seller's earlier releases.
RELEASE_BUCKET_US = 3600 * 1_000_000


def released_to_date_batch(holds: DataFrame, end: dt.datetime) -> DataFrame:
    """Batch form: each matured hold with its seller's running released total (ties by order id).

    The running total is summed in (seller, hour-of-maturity) buckets, so a
    seller holding a large share of all holds is not one task.
    """
    due = holds.where(F.col("available_at") <= F.lit(end)).withColumn("available_us", F.unix_micros("available_at"))
    earlier = sum_before(due, "seller_id", "available_us", {"released_before": F.col("amount").cast("decimal(22,2)")},
                         width=RELEASE_BUCKET_US, ties=["order_id"])
    return earlier.select(
        "order_id", "seller_id", "amount", "available_at",
        (F.col("released_before") + F.col("amount")).cast("decimal(22,2)").alias("released_to_date"),
    )
