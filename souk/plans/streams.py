"""Streaming jobs over a table folder: each runs its stream to the end and returns what it wrote."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from souk.operators import reviews as RV
from souk.operators import settlement as M
from souk.sources.tables import load_tables
from souk.streaming import escrow, payments, ratings
from souk.streaming.runtime import read_batches, run_folder, stage_in_order

WEBHOOK_SECRET = "whsec_test_4f1c9a7e2b"
ESCROW_END = dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
_SETTLE = ["api_calls", "checkouts", "order_lines", "products", "sellers", "seller_wallets", "users"]


def payment_event_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls"])
    out = payments.payment_event_stream(spark, path, WEBHOOK_SECRET, payments.landed_transactions(t.api_calls))
    return read_batches(spark, out, "events").select("call_id", "seq", "reference", "outcome")


def settlement_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, _SETTLE)
    out = payments.settlement_stream(spark, t, path)
    return payments.settled_checkouts(spark, out)


def escrow_release_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["checkouts", "order_lines"])
    folder = run_folder(spark, "escrow-input")
    escrow.stage_holds(spark, M.snapshot_holds(t), folder, ESCROW_END)
    out = escrow.escrow_release_stream(spark, folder)
    return escrow.released_holds(spark, out, ESCROW_END)


def rating_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "reviews", "checkouts", "order_lines"])
    folder = run_folder(spark, "rating-input")
    stage_in_order(RV.review_changes(t), os.path.join(folder, "changes"), "seq")
    out = ratings.rating_stream(spark, t.reviews, folder)
    return ratings.current_ratings(spark, out)


def escrow_release_batch(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["checkouts", "order_lines"])
    return escrow.released_to_date_batch(M.snapshot_holds(t), ESCROW_END)


def settled_batch(spark: SparkSession, path: str) -> DataFrame:
    return M.settle_payments(load_tables(spark, path, _SETTLE), persist=False).report


def payment_events_batch(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_events(load_tables(spark, path, ["api_calls"]).api_calls, WEBHOOK_SECRET)
