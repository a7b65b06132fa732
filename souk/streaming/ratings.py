"""Product ratings kept current under a stream of review changes.

Each change is a signed (sum, count) delta, so the stream keeps one small
aggregate row per product; every micro-batch writes the products it
updated with their rating recomputed from the stored totals plus the
running deltas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.catalog import rating_of, rating_totals
from souk.operators.reviews import rating_deltas
from souk.streaming.runtime import SLICE_FILES, batch_writer, file_stream, run_folder, run_to_end

CHANGE_SCHEMA = (
    "call_id string, seq long, received_at timestamp, op string, review_id string, product_id string, "
    "old_rating int, new_rating int"
)


def rating_stream(spark: SparkSession, reviews: DataFrame, change_folder: str, out: str | None = None,
                  files_per_batch: int = SLICE_FILES) -> str:
    """Run the rating stream over staged change files; returns the run folder (updates under ``ratings``)."""
    out = out or run_folder(spark, "ratings")
    changes = file_stream(spark, change_folder, CHANGE_SCHEMA, files_per_batch)
    running = rating_deltas(changes).groupBy("product_id").agg(
        F.sum("d_sum").alias("d_sum"), F.sum("d_count").alias("d_count")
    )
    base = rating_totals(reviews)

    def frames(batch: DataFrame, batch_id: int) -> dict:
        both = batch.join(base, "product_id", "left")
        s = F.coalesce("rating_sum", F.lit(0)) + F.col("d_sum")
        n = F.coalesce("review_count", F.lit(0)) + F.col("d_count")
        return {"ratings": both.select("product_id", rating_of(s, n).alias("average_rating"),
                                       n.alias("review_count"), F.lit(batch_id).alias("updated_in"))}

    writer = running.writeStream.outputMode("update").foreachBatch(batch_writer(out, frames)).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")
    )
    run_to_end(writer)
    return out


def current_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The latest rating written for each product."""
    updates = spark.read.parquet(os.path.join(out, "ratings"))
    latest = updates.groupBy("product_id").agg(
        F.max_by(F.struct("average_rating", "review_count"), "updated_in").alias("r")
    )
    return latest.select("product_id", F.col("r.average_rating").alias("average_rating"),
                         F.col("r.review_count").alias("review_count"))
