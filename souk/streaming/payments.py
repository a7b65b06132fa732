"""Webhook verification and continuous settlement."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators import settlement as M
from souk.sources import calls as K
from souk.sources.tables import Tables
from souk.streaming.runtime import batch_writer, call_stream, new_calls, read_batches, run_folder, run_to_end

SHA512_BLOCK = 128
CHARGE_SUCCESS = "charge.success"


def hmac_sha512_hex(message: Column, secret: str) -> Column:
    """Lowercase hex HMAC-SHA512 of the UTF-8 bytes of ``message``, from built-in ``sha2``.

    HMAC(k, m) = H((k ^ opad) || H((k ^ ipad) || m)) with the key padded to
    the 128-byte block. The padded keys are computed once here; they appear
    as literals in the plan, so keep event logs of such jobs private.
    """
    key = secret.encode("utf-8")
    if len(key) > SHA512_BLOCK:
        import hashlib

        key = hashlib.sha512(key).digest()
    key = key.ljust(SHA512_BLOCK, b"\0")
    inner_pad = bytearray(b ^ 0x36 for b in key)
    outer_pad = bytearray(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 512))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 512)


def label_webhooks(calls: DataFrame, secret: str) -> DataFrame:
    """Webhook calls labelled bad_signature, ignored or passed; works on a batch or a stream."""
    v = J.parse_body("body")
    good_sig = F.coalesce(F.col("signature") == hmac_sha512_hex(F.col("body"), secret), F.lit(False))
    event_ok = F.coalesce(J.text(v, "$.event") == CHARGE_SUCCESS, F.lit(False))
    outcome = F.when(~good_sig, "bad_signature").when(~J.is_object(v) | ~event_ok, "ignored").otherwise("passed")
    return calls.select("call_id", "seq", "received_at", J.text(v, "$.data.reference").alias("reference"),
                        outcome.alias("outcome"))


def payment_events(api_calls: DataFrame, secret: str) -> DataFrame:
    """Batch form: every distinct webhook call with its outcome."""
    return label_webhooks(K.distinct_calls(api_calls, K.WEBHOOK), secret).drop("received_at")


def landed_transactions(api_calls: DataFrame) -> DataFrame:
    """References of landed gateway transaction records (the source of payment facts)."""
    return M.screen_payments(api_calls).select(
        F.col("reference").alias("record_reference"), F.col("call_id").alias("record_call_id")
    ).where(F.col("record_reference").isNotNull())


def payment_event_stream(spark: SparkSession, folder: str, secret: str, transactions: DataFrame,
                         out: str | None = None, files_per_batch: int | None = None) -> str:
    """Verify webhooks as a checkpointed stream; passed references are joined to landed records.

    Writes ``events`` (every call's outcome), ``matched`` (passed references
    with their gateway record) and ``unmatched`` (passed references with no
    record yet, kept for replay) per batch. Returns the run folder.
    """
    out = out or run_folder(spark, "payment-events")
    labelled = label_webhooks(call_stream(spark, folder, K.WEBHOOK, files_per_batch=files_per_batch), secret)
    records = transactions.dropDuplicates(["record_reference"])

    def frames(batch: DataFrame, batch_id: int) -> dict:
        events = new_calls(spark, batch, batch_id, out, "events").drop("received_at")
        passed = events.where(F.col("outcome") == "passed")
        joined = passed.join(records, F.col("reference") == F.col("record_reference"), "left")
        return {
            "events": events,
            "matched": joined.where(F.col("record_call_id").isNotNull()).select("call_id", "reference", "record_call_id"),
            "unmatched": joined.where(F.col("record_call_id").isNull()).select("call_id", "seq", "reference"),
        }

    writer = labelled.writeStream.foreachBatch(batch_writer(out, frames)).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")
    )
    run_to_end(writer)
    return out


def settlement_stream(spark: SparkSession, t: Tables, folder: str, out: str | None = None,
                      files_per_batch: int | None = None, glob: str | None = "api_calls*.parquet") -> str:
    """Settle checkouts continuously from gateway records; the result equals the batch form in any order of arrival.

    The first valid payment of a checkout, by seq, settles it. Whether a payment
    is valid doesn't depend on other payments, so a micro-batch only needs its own
    best payment per checkout and the one that earlier batches settled it with.
    A checkout is settled once; should an earlier payment arrive later, a
    correction with its time is written beside the first result, and
    :func:`settled_checkouts` reads the valid one. Stock, wallet increments and
    buyer messages go out with the first settlement only, while escrow holds and
    ledger entries carry the payment's seq and are corrected too.

    Outputs go to ``out/<name>/batch_id=<id>``, overwritten if the batch is
    retried, so a restart from the checkpoint neither loses nor repeats one.
    """
    out = out or run_folder(spark, "settlement")
    records = call_stream(spark, folder, K.GATEWAY_VERIFY, files_per_batch=files_per_batch, glob=glob)
    inits = t.api_calls.where(F.col("route") == K.GATEWAY_INIT)

    def frames(batch: DataFrame, batch_id: int) -> dict:
        matched = M.match_payments(t, batch.unionByName(inits)).checkpoint()
        valid = matched.where("outcome = 'accepted'")
        earlier = read_batches(spark, out, "settled", before=batch_id)
        if earlier is None:
            earlier = spark.createDataFrame([], "checkout_id string, call_id string, seq long")
        known = earlier.join(valid.select("checkout_id"), "checkout_id", "left_semi").groupBy("checkout_id").agg(
            F.min_by(F.struct("seq", "call_id"), "seq").alias("known"))
        valid = valid.join(known, "checkout_id", "left").checkpoint()
        is_first = F.coalesce(F.col("seq") < F.col("known.seq"), F.lit(True))
        fresh, better = valid.where("known is null").drop("known"), valid.where(is_first).drop("known")
        first, every = M.settle_payments(t, matched=fresh), M.settle_payments(t, matched=better)
        paid_by = better.select("checkout_id", "call_id", "seq")
        lines = t.order_lines.select(F.col("id").alias("order_id"), "checkout_id").join(paid_by, "checkout_id").select(
            "order_id", "seq")
        # A payment that lost its checkout to another one counts as a second payment for it.
        displaced = valid.where("known is not null and call_id != known.call_id").select(
            F.when(is_first, F.col("known.call_id")).otherwise(F.col("call_id")).alias("call_id"), "checkout_id",
            F.lit("already_processed").alias("reason"))
        rejects = matched.where("outcome != 'accepted'").select("call_id", "checkout_id", F.col("outcome").alias("reason"))
        return {
            "settled": every["settled"].join(paid_by, "checkout_id"), "stock": first["stock"].select("product_id", "sold"),
            "wallet_deltas": first["wallet_deltas"], "holds": every["holds"].join(lines, "order_id"),
            "ledger": every["ledger"].join(lines, "order_id"), "outbox": first["outbox"],
            "rejects": rejects.unionByName(displaced),
        }

    writer = records.writeStream.foreachBatch(batch_writer(out, frames)).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")
    )
    run_to_end(writer)
    return out


def corrected(spark: SparkSession, out: str, name: str, *keys: str) -> DataFrame:
    """The rows of ``settled``, ``holds`` or ``ledger`` that no later correction replaced."""
    rows = read_batches(spark, out, name).drop("batch_id")
    latest = rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), "seq").alias("row"))
    return latest.select("row.*").drop("seq", "call_id")


def settled_checkouts(spark: SparkSession, out: str) -> DataFrame:
    """Every settled checkout with the payment that counts."""
    return corrected(spark, out, "settled", "checkout_id")
