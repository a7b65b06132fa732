"""Streams against their batch forms, over several micro-batches, late files and a restart from the checkpoint."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from souk.operators import settlement as M
from souk.plans import streams as jobs
from souk.sources.calls import call_log_summary
from souk.sources.tables import load_tables
from souk.streaming import calls as ingest
from souk.streaming import escrow, payments
from tests.builders import call, frame, tables
from tests.oracle import spark_rows

PARTS = 5


def _land(src: str, folder: str, parts: range) -> None:
    """Write some of the log's five seq ranges as files, the newest range first, so that older calls arrive late."""
    log = pq.read_table(os.path.join(src, "api_calls.parquet"))
    seqs = sorted(log["seq"].to_pylist())
    bounds = [-1, *(seqs[len(seqs) * i // PARTS] for i in range(1, PARTS)), seqs[-1]]
    for i in parts:
        low, high = bounds[PARTS - 1 - i], bounds[PARTS - i]
        part = log.filter(pc.and_(pc.greater(log["seq"], low), pc.less_equal(log["seq"], high)))
        path = os.path.join(folder, f"api_calls_{i:02d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def folders(tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    return str(source), str(out)


def test_webhook_stream_reads_a_log_of_many_part_files(spark, folders):
    source, _ = folders
    # Made up for the test: unsigned calls.
    log = frame(spark, "api_calls", [call(seq, "POST /payments/webhook", {"event": "x"}) for seq in (1, 2)])
    log.repartition(2).write.parquet(f"{source}/api_calls.parquet")
    log.write.parquet(f"{source}/other.parquet")
    got = jobs.payment_event_stream(spark, source).collect()
    assert sorted((r.call_id, r.outcome) for r in got) == [("call-1", "bad_signature"), ("call-2", "bad_signature")]


def test_settlement_stream_reads_a_log_of_many_part_files(spark, folders):
    source, _ = folders
    # Made up for the test: one payment for each of two checkouts.
    def paid(n: int) -> dict:
        return {"status": "success", "currency": "NGN", "reference": f"r{n}", "amount": 1000, "metadata": {"checkoutId": f"o{n}"}}

    t = tables(spark, users=[{"id": "u1", "email": "u1@shop.example"}], products=[{"id": "p1", "stock_quantity": 5}],
               checkouts=[{"id": f"o{n}", "user_id": "u1", "total_amount": "10.00", "gateway_reference": f"r{n}"} for n in (1, 2)],
               order_lines=[{"id": f"l{n}", "checkout_id": f"o{n}", "product_id": "p1", "seller_id": "s1", "quantity": 1,
                             "subtotal": "10.00", "commission_amount": "1.00", "seller_earning": "9.00"} for n in (1, 2)],
               api_calls=[call(n, "GATEWAY transaction.verify", paid(n)) for n in (1, 2)])
    for name in jobs._SETTLE:
        t[name].repartition(2).write.parquet(f"{source}/{name}.parquet")
    assert sorted(r.checkout_id for r in jobs.settlement_stream(spark, source).collect()) == ["o1", "o2"]


def test_call_ingest_stream_equals_batch_summary(spark, sf0001, folders):
    source, out = folders
    t = load_tables(spark, sf0001, ["api_calls"])
    for parts in (range(1), range(1, PARTS)):
        _land(sf0001, source, parts)
        ingest.ingest_call_stream(spark, source, out=out, files_per_batch=1)
    assert spark_rows(ingest.landed_summary(spark, out)) == spark_rows(call_log_summary(t.api_calls))


def test_escrow_stream_equals_running_totals(spark, sf0001, folders):
    source, out = folders
    t = load_tables(spark, sf0001, ["checkouts", "order_lines"])
    holds = M.snapshot_holds(t)
    escrow.stage_holds(spark, holds, source, jobs.ESCROW_END, parts=6)
    escrow.escrow_release_stream(spark, source, out=out, files_per_batch=2)
    got = spark_rows(escrow.released_holds(spark, out, jobs.ESCROW_END))
    assert got and got == spark_rows(escrow.released_to_date_batch(holds, jobs.ESCROW_END))


def test_webhook_outcomes_match_a_brute_force_check(spark, sf001):
    import hashlib
    import hmac
    import json

    log = pq.read_table(os.path.join(sf001, "api_calls.parquet")).to_pylist()
    expect = {}
    for row in log:
        if row["route"] != "POST /payments/webhook":
            continue
        body, sig = row["body"], row["signature"]
        mac = hmac.new(jobs.WEBHOOK_SECRET.encode(), (body or "").encode("utf-8"), hashlib.sha512).hexdigest()
        if sig is None or body is None or sig != mac:
            outcome = "bad_signature"
        else:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            ok = isinstance(doc, dict) and doc.get("event") == "charge.success"
            outcome = "passed" if ok else "ignored"
        expect[row["call_id"]] = outcome
    t = load_tables(spark, sf001, ["api_calls"])
    got = {r.call_id: r.outcome for r in payments.payment_events(t.api_calls, jobs.WEBHOOK_SECRET).collect()}
    assert got == expect
    assert {"bad_signature", "passed"} <= set(got.values())
