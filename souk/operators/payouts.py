"""Seller withdrawals, payouts and wallet reconciliation.

A seller has at most one open (pending or processing) request, so within a
batch of calls at most one request per seller can be accepted. The
sequential handler therefore reduces to set operations: the first eligible
call per seller (a grouped ``min(seq)``, combined partially before the
shuffle) is accepted and every later call sees its reserved amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.keys import derived_id, utc_wall_time
from souk.functions.money import MONEY, minor_units, total
from souk.operators.result import Result
from souk.operators.sequence import sum_before
from souk.operators.settlement import hold_earnings, paid_lines, withdrawal_debits
from souk.sources import calls as K
from souk.session import ensure_checkpoint_dir
from souk.sources.tables import Tables

OPEN_STATUSES = ("pending", "processing")


def seller_of_user(t: Tables) -> DataFrame:
    """One store per user (the lowest seller id when a user has several)."""
    cols = ["id", "is_verified", "gateway_recipient_code"]
    best = t.sellers.groupBy("user_id").agg(F.min_by(F.struct(*cols), F.col("id")).alias("s"))
    return best.select(
        F.col("user_id").alias("actor_id"), F.col("s.id").alias("seller_id"),
        F.col("s.is_verified").alias("is_verified"),
    )


def _money_amount(v: Column, path: str) -> Column:
    """A positive amount with at most two decimals that fits a money column; NULL otherwise."""
    x = J.number(v, path)
    ok = (x > 0) & (x == F.round(x, 2)) & (x < F.lit(10**10))
    return F.when(ok, x.cast(MONEY))


def request_withdrawals(t: Tables, api_calls: DataFrame | None = None) -> Result:
    """Assess withdrawal requests in seq order and reserve the accepted amounts."""
    log = api_calls if api_calls is not None else t.api_calls
    calls = K.distinct_calls(log, K.WITHDRAWAL_REQUEST).select(
        "call_id", "seq", "received_at", "actor_id", _money_amount(F.col("v"), "$.amount").alias("amount")
    )
    open_now = t.withdrawal_requests.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("seller_id").agg(
        F.lit(True).alias("open_before")
    )
    wallets = t.seller_wallets.select(
        "seller_id", F.lit(True).alias("has_wallet"),
        F.coalesce("available_balance", F.lit(0).cast(MONEY)).alias("available"),
    )
    assessed = (
        calls.join(seller_of_user(t), "actor_id", "left")
        .join(wallets, "seller_id", "left")
        .join(open_now, "seller_id", "left")
    )
    pre = (
        F.when(F.col("amount").isNull(), "invalid_amount")
        .when(F.col("seller_id").isNull(), "not_a_seller")
        .when(F.col("is_verified") == F.lit(False), "not_verified")
        .when(F.col("has_wallet").isNull(), "no_wallet")
    )
    assessed = assessed.withColumn("pre", pre).withColumn("open_before", F.coalesce("open_before", F.lit(False)))
    eligible = F.col("pre").isNull() & ~F.col("open_before") & (F.col("amount") <= F.col("available"))
    firsts = assessed.where(eligible).groupBy("seller_id").agg(
        F.min_by(F.struct("seq", "amount"), F.col("seq")).alias("first")
    ).select("seller_id", F.col("first.seq").alias("accepted_seq"), F.col("first.amount").alias("accepted_amount"))
    assessed = assessed.join(firsts, "seller_id", "left")
    after = F.coalesce(F.col("accepted_seq") < F.col("seq"), F.lit(False))
    balance = F.col("available") - F.when(after, F.col("accepted_amount")).otherwise(F.lit(0))
    outcome = F.coalesce(
        F.col("pre"),
        F.when(balance < F.col("amount"), "insufficient_balance")
        .when(F.col("open_before") | after, "open_request_exists")
        .otherwise("accepted"),
    )
    assessed = assessed.withColumn("outcome", outcome)
    report = assessed.select(
        "call_id", "seq", "seller_id", "amount", "outcome"
    )
    ok = assessed.where(F.col("outcome") == "accepted")
    new_requests = ok.select(
        derived_id("withdrawal_request", "call_id").alias("id"), "seller_id", "amount",
        F.lit("pending").alias("status"), utc_wall_time("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("approved_at"), F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("string").alias("failure_reason"), F.lit(None).cast("string").alias("gateway_reference"),
        F.lit(None).cast("string").alias("gateway_transfer_code"),
    )
    moved = ok.select("seller_id", F.col("amount").alias("moved"))
    wallets_after = (
        t.seller_wallets.join(moved, "seller_id", "left")
        .withColumn("available_balance", (F.col("available_balance") - F.coalesce("moved", F.lit(0))).cast(MONEY))
        .withColumn("reserved_balance", (F.col("reserved_balance") + F.coalesce("moved", F.lit(0))).cast(MONEY))
        .select(*t.seller_wallets.columns)
    )
    return Result(
        "report", report=report, withdrawal_requests=t.withdrawal_requests.unionByName(new_requests),
        new_requests=new_requests, seller_wallets=wallets_after,
        rejects=report.where(F.col("outcome") != "accepted").select("call_id", F.col("outcome").alias("reason")),
    )


REQUEST_WITHDRAWALS_SQL = """
WITH calls AS (
  SELECT call_id, any_value(seq) AS seq, any_value(actor_id) AS actor_id, any_value(body) AS body FROM api_calls
  WHERE route = 'POST /payments/seller/request-withdrawal' GROUP BY call_id
), parsed AS (
  SELECT call_id, seq, actor_id,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN
           CASE WHEN json_type(body::JSON, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(json_extract_string(body::JSON, '$.amount') AS DECIMAL(38,10)) END END AS x
  FROM calls
), amounts AS (
  SELECT *, CASE WHEN x > 0 AND x = round(x, 2) AND x < 10000000000 THEN x::DECIMAL(12,2) END AS amount FROM parsed
), sellers1 AS (
  SELECT user_id, arg_min(id, id) AS seller_id, arg_min(is_verified, id) AS is_verified FROM sellers GROUP BY user_id
), assessed AS (
  SELECT a.*, s.seller_id, s.is_verified, w.seller_id IS NOT NULL AS has_wallet,
         coalesce(w.available_balance, 0) AS available,
         EXISTS (SELECT 1 FROM withdrawal_requests r WHERE r.seller_id = s.seller_id
                 AND r.status IN ('pending', 'processing')) AS open_before
  FROM amounts a LEFT JOIN sellers1 s ON s.user_id = a.actor_id
  LEFT JOIN seller_wallets w ON w.seller_id = s.seller_id
), pre AS (
  SELECT *, CASE WHEN amount IS NULL THEN 'invalid_amount' WHEN seller_id IS NULL THEN 'not_a_seller'
                 WHEN is_verified = false THEN 'not_verified' WHEN NOT has_wallet THEN 'no_wallet' END AS pre
  FROM assessed
), firsts AS (
  SELECT seller_id, min(seq) AS accepted_seq, arg_min(amount, seq) AS accepted_amount FROM pre
  WHERE pre IS NULL AND NOT open_before AND amount <= available GROUP BY seller_id
)
SELECT p.call_id, p.seq, p.seller_id, p.amount,
       coalesce(p.pre,
         CASE WHEN p.available - CASE WHEN coalesce(f.accepted_seq < p.seq, false) THEN f.accepted_amount ELSE 0 END
                   < p.amount THEN 'insufficient_balance'
              WHEN p.open_before OR coalesce(f.accepted_seq < p.seq, false) THEN 'open_request_exists'
              ELSE 'accepted' END) AS outcome
FROM pre p LEFT JOIN firsts f ON f.seller_id = p.seller_id
"""


def _admins(t: Tables) -> DataFrame:
    return t.users.where(F.col("role") == "admin").select(F.col("id").alias("actor_id"), F.lit(True).alias("is_admin"))


def assess_decisions(t: Tables, api_calls: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Withdrawal decisions labelled in seq order; the first valid decision per pending request counts."""
    requests = requests if requests is not None else t.withdrawal_requests
    calls = K.distinct_calls(api_calls, K.WITHDRAWAL_DECIDE).select(
        "call_id", "seq", "received_at", "actor_id",
        J.text("v", "$.requestId").alias("request_id"), J.text("v", "$.decision").alias("decision"),
    )
    reqs = requests.select(F.col("id").alias("request_id"), F.col("status").alias("request_status"),
                           F.lit(True).alias("stored"))
    assessed = calls.join(_admins(t), "actor_id", "left").join(reqs, "request_id", "left")
    pre = (
        F.when(~F.coalesce(F.col("decision").isin("approve", "reject"), F.lit(False)), "invalid_decision")
        .when(F.col("is_admin").isNull(), "not_admin")
        .when(F.col("stored").isNull(), "not_found")
        .when(~F.col("request_status").eqNullSafe("pending"), "not_pending")
    )
    assessed = assessed.withColumn("pre", pre)
    firsts = assessed.where(F.col("pre").isNull()).groupBy("request_id").agg(F.min("seq").alias("decided_seq"))
    assessed = assessed.join(firsts, "request_id", "left")
    outcome = F.coalesce(
        F.col("pre"),
        F.when(F.col("seq") > F.col("decided_seq"), "not_pending")
        .when(F.col("decision") == "approve", "approved")
        .otherwise("rejected"),
    )
    return assessed.withColumn("outcome", outcome)


def decide_withdrawals(t: Tables, api_calls: DataFrame | None = None) -> Result:
    """Apply admin decisions: rejections refund the reserve; approvals queue a transfer."""
    log = api_calls if api_calls is not None else t.api_calls
    assessed = assess_decisions(t, log)
    report = assessed.select("call_id", "seq", "request_id", "outcome")
    decided = assessed.where(F.col("outcome").isin("approved", "rejected")).select(
        F.col("request_id").alias("id"), F.col("outcome").alias("decision"), "received_at", "call_id"
    )
    reqs = t.withdrawal_requests.join(decided, "id", "left")
    requests_after = (
        reqs.withColumn(
            "status",
            F.when(F.col("decision") == "approved", "processing")
            .when(F.col("decision") == "rejected", "rejected").otherwise(F.col("status")),
        )
        .withColumn(
            "processed_at",
            F.when(F.col("decision") == "rejected", F.col("received_at")).otherwise(F.col("processed_at")),
        )
        .select(*t.withdrawal_requests.columns)
    )
    approved = t.withdrawal_requests.join(decided.where(F.col("decision") == "approved"), "id")
    payouts = approved.select(
        derived_id("payout", "id").alias("id"), "seller_id", F.col("id").alias("withdrawal_request_id"),
        "amount", F.lit(None).cast("string").alias("gateway_transfer_code"), F.lit("pending").alias("status"),
        utc_wall_time("received_at").alias("created_at"),
        F.lit(None).cast("string").alias("gateway_reference"),
    )
    recipients = t.sellers.select(F.col("id").alias("seller_id"), F.col("gateway_recipient_code").alias("recipient"))
    transfers = approved.join(recipients, "seller_id", "left").select(
        F.col("id").alias("request_id"), "seller_id", "recipient",
        minor_units(F.col("amount")).alias("amount_minor"), F.lit("Marketplace earnings").alias("reason"),
    )
    refunds = t.withdrawal_requests.join(decided.where(F.col("decision") == "rejected"), "id").groupBy(
        "seller_id"
    ).agg(F.sum("amount").alias("refund"))
    wallets = (
        t.seller_wallets.join(refunds, "seller_id", "left")
        .withColumn("available_balance", (F.col("available_balance") + F.coalesce("refund", F.lit(0))).cast(MONEY))
        .withColumn("reserved_balance", (F.col("reserved_balance") - F.coalesce("refund", F.lit(0))).cast(MONEY))
        .select(*t.seller_wallets.columns)
    )
    return Result(
        "report", report=report, withdrawal_requests=requests_after, seller_payouts=payouts,
        transfers=transfers, seller_wallets=wallets,
    )


_DECISIONS_SQL = """
decide_calls AS (
  SELECT call_id, any_value(seq) AS seq, any_value(actor_id) AS actor_id, any_value(body) AS body FROM api_calls
  WHERE route = 'POST /payments/admin/decide-withdrawal' GROUP BY call_id
), decide_parsed AS (
  SELECT call_id, seq, actor_id,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_extract_string(body::JSON, '$.requestId') END AS request_id,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_extract_string(body::JSON, '$.decision') END AS decision
  FROM decide_calls
), decide_pre AS (
  SELECT d.*, r.status AS request_status,
         CASE WHEN coalesce(d.decision NOT IN ('approve', 'reject'), true) THEN 'invalid_decision'
              WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = d.actor_id AND u.role = 'admin') THEN 'not_admin'
              WHEN r.id IS NULL THEN 'not_found'
              WHEN r.status IS DISTINCT FROM 'pending' THEN 'not_pending' END AS pre
  FROM decide_parsed d LEFT JOIN withdrawal_requests r ON r.id = d.request_id
), decisions AS (
  SELECT p.*, coalesce(p.pre, CASE WHEN p.seq > min(CASE WHEN p.pre IS NULL THEN p.seq END) OVER (PARTITION BY p.request_id)
                                   THEN 'not_pending'
                                   WHEN p.decision = 'approve' THEN 'approved' ELSE 'rejected' END) AS outcome
  FROM decide_pre p
)"""

DECIDE_WITHDRAWALS_SQL = "WITH " + _DECISIONS_SQL + "\nSELECT call_id, seq, request_id, outcome FROM decisions"


def assess_transfer_results(t: Tables, api_calls: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Transfer results labelled in seq order against requests processing at that point."""
    decisions = decisions if decisions is not None else assess_decisions(t, api_calls)
    approved_at = decisions.where(F.col("outcome") == "approved").select(
        "request_id", F.col("seq").alias("start_seq")
    )
    snapshot = t.withdrawal_requests.where(F.col("status") == "processing").select(
        F.col("id").alias("request_id"), F.lit(-1).cast("long").alias("start_seq")
    )
    processing = snapshot.unionByName(approved_at).groupBy("request_id").agg(F.min("start_seq").alias("start_seq"))
    calls = K.distinct_calls(api_calls, K.TRANSFER_RESULT).select(
        "call_id", "seq", "received_at",
        J.text("v", "$.requestId").alias("request_id"),
        ((J.jtype("v", "$.ok") == "BOOLEAN") & (J.text("v", "$.ok") == "true")).alias("ok"),
        J.text("v", "$.reference").alias("reference"),
        J.text("v", "$.transfer_code").alias("transfer_code"),
        J.text("v", "$.error").alias("error"),
    )
    reqs = t.withdrawal_requests.select(F.col("id").alias("request_id"), "seller_id")
    codes = t.sellers.select(F.col("id").alias("seller_id"), F.col("gateway_recipient_code").alias("recipient"))
    assessed = calls.join(processing, "request_id", "left").join(reqs, "request_id", "left").join(codes, "seller_id", "left")
    live = F.coalesce(F.col("start_seq") < F.col("seq"), F.lit(False))
    firsts = assessed.where(live).groupBy("request_id").agg(F.min("seq").alias("done_seq"))
    assessed = assessed.join(firsts, "request_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False)) & F.col("recipient").isNotNull()
    outcome = (
        F.when(~live | (F.col("seq") > F.col("done_seq")), "not_processing")
        .when(ok, "paid")
        .otherwise("failed")
    )
    return assessed.withColumn("outcome", outcome)


def apply_transfer_results(t: Tables, api_calls: DataFrame | None = None) -> Result:
    """Complete (pay out and post a debit) or unwind (refund the reserve) approved withdrawals."""
    log = api_calls if api_calls is not None else t.api_calls
    assessed = assess_transfer_results(t, log)
    report = assessed.select("call_id", "seq", "request_id", "outcome")
    done = assessed.where(F.col("outcome").isin("paid", "failed")).select(
        F.col("request_id").alias("id"), F.col("outcome").alias("result"), "received_at", "reference",
        "transfer_code", F.coalesce("error", F.when(F.col("recipient").isNull(), F.lit("missing recipient code")),
                                    F.lit("transfer failed")).alias("error"),
    )
    reqs = t.withdrawal_requests.join(done, "id", "left")
    paid = F.col("result") == "paid"
    failed = F.col("result") == "failed"
    requests_after = (
        reqs.withColumn("status", F.when(paid, "paid").when(failed, "failed").otherwise(F.col("status")))
        .withColumn("processed_at", F.coalesce("received_at", "processed_at"))
        .withColumn("failure_reason", F.when(failed, F.col("error")).otherwise(F.col("failure_reason")))
        .withColumn("gateway_reference", F.when(paid, F.col("reference")).otherwise(F.col("gateway_reference")))
        .withColumn("gateway_transfer_code",
                    F.when(paid, F.col("transfer_code")).otherwise(F.col("gateway_transfer_code")))
        .select(*t.withdrawal_requests.columns)
    )
    amounts = t.withdrawal_requests.join(done, "id")
    moves = amounts.groupBy("seller_id").agg(
        F.sum(F.when(F.col("result") == "failed", F.col("amount"))).alias("refund"),
        F.sum("amount").alias("released"),
    )
    wallets = (
        t.seller_wallets.join(moves, "seller_id", "left")
        .withColumn("available_balance", (F.col("available_balance") + F.coalesce("refund", F.lit(0))).cast(MONEY))
        .withColumn("reserved_balance", (F.col("reserved_balance") - F.coalesce("released", F.lit(0))).cast(MONEY))
        .select(*t.seller_wallets.columns)
    )
    debits = withdrawal_debits(requests_after.join(done.select("id"), "id", "left_semi"))
    finished = amounts.select(
        derived_id("payout", "id").alias("id"), "seller_id", F.col("id").alias("withdrawal_request_id"), "amount",
        F.when(F.col("result") == "paid", "success").otherwise("failed").alias("status"),
        F.when(F.col("result") == "paid", F.col("reference")).alias("gateway_reference"),
        F.when(F.col("result") == "paid", F.col("transfer_code")).alias("gateway_transfer_code"),
        F.when(F.col("result") == "failed", F.col("error")).alias("failure_reason"),
        utc_wall_time("received_at").alias("updated_at"),
    )
    return Result(
        "report", report=report, withdrawal_requests=requests_after, seller_wallets=wallets, ledger=debits,
        seller_payouts=finished,
    )


APPLY_TRANSFER_RESULTS_SQL = "WITH " + _DECISIONS_SQL + """,
processing AS (
  SELECT request_id, min(start_seq) AS start_seq FROM (
    SELECT id AS request_id, -1 AS start_seq FROM withdrawal_requests WHERE status = 'processing'
    UNION ALL SELECT request_id, seq FROM decisions WHERE outcome = 'approved') GROUP BY request_id
), result_calls AS (
  SELECT call_id, any_value(seq) AS seq, any_value(body) AS body FROM api_calls
  WHERE route = 'GATEWAY transfer.result' GROUP BY call_id
), results AS (
  SELECT call_id, seq,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_extract_string(body::JSON, '$.requestId') END AS request_id,
         coalesce(json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.ok') = 'BOOLEAN'
                  AND json_extract_string(body::JSON, '$.ok') = 'true', false) AS ok
  FROM result_calls
), assessed AS (
  SELECT r.*, coalesce(p.start_seq < r.seq, false) AS live, s.gateway_recipient_code AS recipient
  FROM results r LEFT JOIN processing p USING (request_id)
  LEFT JOIN withdrawal_requests w ON w.id = r.request_id LEFT JOIN sellers s ON s.id = w.seller_id
), firsts AS (
  SELECT *, min(CASE WHEN live THEN seq END) OVER (PARTITION BY request_id) AS done_seq FROM assessed
)
SELECT call_id, seq, request_id,
       CASE WHEN NOT live OR seq > done_seq THEN 'not_processing'
            WHEN ok AND recipient IS NOT NULL THEN 'paid' ELSE 'failed' END AS outcome
FROM firsts
"""

CUT_RELEASE = dt.datetime(2026, 11, 30, 1, 0, 0, tzinfo=dt.timezone.utc)


def rebuilt_balances(t: Tables, released_by: dt.datetime = CUT_RELEASE) -> DataFrame:
    """Per seller balances rebuilt from facts: one union of signed parts, one grouped sum."""
    zero = F.lit(0).cast(MONEY)
    holds = hold_earnings(paid_lines(t, verified_only=True), extra=("subtotal",))
    released = F.col("available_at") <= F.lit(released_by)
    from_lines = holds.select(
        "seller_id",
        F.when(~released, F.col("amount")).otherwise(zero).alias("pending"),
        F.when(released, F.col("amount")).otherwise(zero).alias("released"),
        zero.alias("reserved"), zero.alias("withdrawn"), F.col("subtotal").alias("sales"),
    )
    w = t.withdrawal_requests
    from_withdrawals = w.where(F.col("status").isin("pending", "processing", "paid")).select(
        "seller_id", zero.alias("pending"), zero.alias("released"),
        F.when(F.col("status").isin(*OPEN_STATUSES), F.col("amount")).otherwise(zero).alias("reserved"),
        F.when(F.col("status") == "paid", F.col("amount")).otherwise(zero).alias("withdrawn"),
        zero.alias("sales"),
    )
    sums = from_lines.unionByName(from_withdrawals).groupBy("seller_id").agg(
        *[total(F.col(c)).alias(c) for c in ["pending", "released", "reserved", "withdrawn", "sales"]]
    )
    return sums.select(
        "seller_id",
        F.col("pending").alias("rebuilt_pending"),
        (F.col("released") - F.col("reserved") - F.col("withdrawn")).cast("decimal(22,2)").alias("rebuilt_available"),
        F.col("reserved").alias("rebuilt_reserved"),
        F.col("sales").alias("rebuilt_lifetime_sales"),
    )


def reconcile_wallets(t: Tables) -> DataFrame:
    """Sellers whose stored wallet is missing or drifts from the balances rebuilt from facts."""
    stored = t.seller_wallets.select(
        "seller_id", F.lit(True).alias("has_wallet"),
        F.col("pending_balance").alias("stored_pending"), F.col("available_balance").alias("stored_available"),
        F.col("reserved_balance").alias("stored_reserved"), F.col("lifetime_sales").alias("stored_lifetime_sales"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    both = stored.join(rebuilt_balances(t), "seller_id", "full_outer")
    parts = ["pending", "available", "reserved", "lifetime_sales"]
    both = both.select(
        "seller_id", "has_wallet",
        *[c for p in parts for c in (F.col(f"stored_{p}"), F.coalesce(F.col(f"rebuilt_{p}"), zero).alias(f"rebuilt_{p}"))],
    )
    drift = F.col("has_wallet").isNull()
    for p in parts:
        drift = drift | ~F.col(f"stored_{p}").eqNullSafe(F.col(f"rebuilt_{p}"))
    return both.where(drift).select(
        "seller_id", *[c for p in parts for c in (f"stored_{p}", f"rebuilt_{p}")]
    )


RECONCILE_WALLETS_SQL = """
WITH lines AS (
  SELECT o.seller_id, o.seller_earning AS amount, o.subtotal,
         c.payment_verified_at + INTERVAL 192 HOUR <= TIMESTAMPTZ '2026-11-30 01:00:00+00' AS released
  FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id
  WHERE c.payment_status = 'paid' AND c.payment_verified_at IS NOT NULL
), parts AS (
  SELECT seller_id, CASE WHEN NOT released THEN amount ELSE 0 END AS pending,
         CASE WHEN released THEN amount ELSE 0 END AS rel, 0 AS reserved, 0 AS withdrawn, subtotal AS sales FROM lines
  UNION ALL
  SELECT seller_id, 0, 0, CASE WHEN status IN ('pending', 'processing') THEN amount ELSE 0 END,
         CASE WHEN status = 'paid' THEN amount ELSE 0 END, 0
  FROM withdrawal_requests WHERE status IN ('pending', 'processing', 'paid')
), rebuilt AS (
  SELECT seller_id, sum(pending)::DECIMAL(22,2) AS p, (sum(rel) - sum(reserved) - sum(withdrawn))::DECIMAL(22,2) AS a,
         sum(reserved)::DECIMAL(22,2) AS r, sum(sales)::DECIMAL(22,2) AS s
  FROM parts GROUP BY seller_id
), joined AS (
  SELECT coalesce(w.seller_id, b.seller_id) AS seller_id, w.seller_id IS NOT NULL AS has_wallet,
         w.pending_balance AS stored_pending, coalesce(b.p, 0)::DECIMAL(22,2) AS rebuilt_pending,
         w.available_balance AS stored_available, coalesce(b.a, 0)::DECIMAL(22,2) AS rebuilt_available,
         w.reserved_balance AS stored_reserved, coalesce(b.r, 0)::DECIMAL(22,2) AS rebuilt_reserved,
         w.lifetime_sales AS stored_lifetime_sales, coalesce(b.s, 0)::DECIMAL(22,2) AS rebuilt_lifetime_sales
  FROM seller_wallets w FULL OUTER JOIN rebuilt b ON b.seller_id = w.seller_id
)
SELECT seller_id, stored_pending, rebuilt_pending, stored_available, rebuilt_available, stored_reserved,
       rebuilt_reserved, stored_lifetime_sales, rebuilt_lifetime_sales
FROM joined
WHERE NOT has_wallet OR stored_pending IS DISTINCT FROM rebuilt_pending
   OR stored_available IS DISTINCT FROM rebuilt_available OR stored_reserved IS DISTINCT FROM rebuilt_reserved
   OR stored_lifetime_sales IS DISTINCT FROM rebuilt_lifetime_sales
"""


def withdrawal_cycle(t: Tables, api_calls: DataFrame | None = None, persist: bool = True,
                     credits: DataFrame | None = None) -> Result:
    """Run requests, admin decisions and transfer results together in seq order.

    ``credits`` (seller_id, seq, amount) become available just before the call with that seq.

    Decisions and transfer results concern stored requests only (a new
    request's id cannot appear in the log), so they are assessed first. Their
    effects become per-seller events (refunds to available, requests closing)
    and every request call sees the running balance and open-request count
    as of its seq (running sums per seller, split by seq buckets).

    Decisions, transfer results and assessed requests each feed several
    outputs, so they are checkpointed once (in the cluster's checkpoint
    folder) instead of being recomputed per output.
    """
    log = api_calls if api_calls is not None else t.api_calls

    def once(df: DataFrame) -> DataFrame:
        if not persist:
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    decisions = once(assess_decisions(t, log).drop("v"))
    results = once(assess_transfer_results(t, log, decisions).drop("v"))
    reqs = t.withdrawal_requests.select(F.col("id").alias("request_id"), "seller_id", "amount")
    decided = decisions.where(F.col("outcome").isin("approved", "rejected")).select(
        "request_id", "seq", "received_at", "outcome")
    finished = results.where(F.col("outcome").isin("paid", "failed")).select(
        "request_id", "seq", "received_at", "outcome", "reference", "transfer_code", "error", "recipient")
    zero = F.lit(0).cast(MONEY)
    events = decided.unionByName(finished.select("request_id", "seq", "received_at", "outcome")).join(reqs, "request_id")
    events = events.select(
        "seller_id", "seq",
        F.when(F.col("outcome").isin("rejected", "failed"), F.col("amount")).otherwise(zero).alias("d_available"),
        F.when(F.col("outcome").isin("rejected", "failed", "paid"), F.lit(-1)).otherwise(F.lit(0)).alias("d_open"),
        F.when(F.col("outcome").isin("rejected", "failed", "paid"), -F.col("amount")).otherwise(zero).alias("d_reserved"),
        F.lit(None).cast("string").alias("call_id"), F.lit(1).alias("place"),
    )
    calls = K.distinct_calls(log, K.WITHDRAWAL_REQUEST).select(
        "call_id", "seq", "received_at", "actor_id", _money_amount(F.col("v"), "$.amount").alias("amount")
    ).join(seller_of_user(t), "actor_id", "left")
    timeline = calls.where(F.col("seller_id").isNotNull()).select(
        "seller_id", "seq", zero.alias("d_available"), F.lit(0).alias("d_open"), "call_id", F.lit(1).alias("place")
    ).unionByName(events.drop("d_reserved"))
    if credits is not None:
        timeline = timeline.unionByName(credits.select(
            "seller_id", "seq", F.col("amount").alias("d_available"), F.lit(0).alias("d_open"),
            F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("place")))
    asof = sum_before(timeline, "seller_id", "seq", {"refunded": F.col("d_available"), "closed": F.col("d_open")},
                      ties=["place"])
    asof = asof.where(F.col("call_id").isNotNull()).select("call_id", "refunded", "closed")
    open0 = t.withdrawal_requests.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("open0"))
    wallets = t.seller_wallets.select(
        "seller_id", F.lit(True).alias("has_wallet"),
        F.coalesce("available_balance", F.lit(0).cast(MONEY)).alias("available0"),
    )
    assessed = (
        calls.join(asof, "call_id", "left").join(wallets, "seller_id", "left").join(open0, "seller_id", "left")
        .withColumn("available", F.col("available0") + F.coalesce("refunded", zero))
        .withColumn("open_before", (F.coalesce("open0", F.lit(0)) + F.coalesce("closed", F.lit(0))) > 0)
    )
    pre = (
        F.when(F.col("amount").isNull(), "invalid_amount")
        .when(F.col("seller_id").isNull(), "not_a_seller")
        .when(F.col("is_verified") == F.lit(False), "not_verified")
        .when(F.col("has_wallet").isNull(), "no_wallet")
    )
    assessed = assessed.withColumn("pre", pre)
    eligible = F.col("pre").isNull() & ~F.col("open_before") & (F.col("amount") <= F.col("available"))
    firsts = assessed.where(eligible).groupBy("seller_id").agg(
        F.min_by(F.struct("seq", "amount"), F.col("seq")).alias("first")
    ).select("seller_id", F.col("first.seq").alias("accepted_seq"), F.col("first.amount").alias("accepted_amount"))
    assessed = assessed.join(firsts, "seller_id", "left")
    after = F.coalesce(F.col("accepted_seq") < F.col("seq"), F.lit(False))
    balance = F.col("available") - F.when(after, F.col("accepted_amount")).otherwise(F.lit(0))
    outcome = F.coalesce(
        F.col("pre"),
        F.when(balance < F.col("amount"), "insufficient_balance")
        .when(F.col("open_before") | after, "open_request_exists").otherwise("accepted"),
    )
    assessed = once(assessed.withColumn("outcome", outcome).drop("v"))
    new_requests = assessed.where(F.col("outcome") == "accepted").select(
        derived_id("withdrawal_request", "call_id").alias("id"), "seller_id", "amount",
        F.lit("pending").alias("status"), utc_wall_time("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("approved_at"), F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("string").alias("failure_reason"), F.lit(None).cast("string").alias("gateway_reference"),
        F.lit(None).cast("string").alias("gateway_transfer_code"),
    )
    last = decided.select("request_id", F.col("outcome").alias("decision"), F.col("received_at").alias("decided_at")) \
        .join(finished.select("request_id", F.col("outcome").alias("result"), F.col("received_at").alias("done_at"),
                              "reference", "transfer_code", "error"), "request_id", "full_outer")
    stored = t.withdrawal_requests.join(last.withColumnRenamed("request_id", "id"), "id", "left")
    status = (
        F.when(F.col("result") == "paid", "paid").when(F.col("result") == "failed", "failed")
        .when(F.col("decision") == "rejected", "rejected").when(F.col("decision") == "approved", "processing")
        .otherwise(F.col("status"))
    )
    requests_after = (
        stored.withColumn("status", status)
        .withColumn("processed_at", F.coalesce("done_at", F.when(F.col("decision") == "rejected", F.col("decided_at")),
                                               "processed_at"))
        .withColumn("failure_reason", F.when(F.col("result") == "failed",
                                             F.coalesce("error", F.lit("transfer failed"))).otherwise(F.col("failure_reason")))
        .withColumn("gateway_reference", F.when(F.col("result") == "paid", F.col("reference")).otherwise(F.col("gateway_reference")))
        .withColumn("gateway_transfer_code",
                    F.when(F.col("result") == "paid", F.col("transfer_code")).otherwise(F.col("gateway_transfer_code")))
        .select(*t.withdrawal_requests.columns)
        .unionByName(new_requests)
    )
    from souk.operators.reports import payouts_from_requests

    payouts = payouts_from_requests(requests_after)
    reserved = requests_after.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("seller_id").agg(
        F.sum("amount").alias("reserved"))
    moves = events.groupBy("seller_id").agg(F.sum("d_available").alias("refunds"))
    taken = new_requests.groupBy("seller_id").agg(F.sum("amount").alias("taken"))
    balances = (
        t.seller_wallets.select("seller_id", "available_balance", "reserved_balance")
        .join(moves, "seller_id", "left").join(taken, "seller_id", "left").join(reserved, "seller_id", "left")
        .select(
            "seller_id",
            (F.col("available_balance") + F.coalesce("refunds", zero) - F.coalesce("taken", zero))
            .cast("decimal(22,2)").alias("available_balance"),
            F.coalesce("reserved", zero).cast("decimal(22,2)").alias("reserved_balance"),
        )
    )
    report = assessed.select("call_id", "seq", "seller_id", "amount", "outcome").unionByName(
        decisions.select("call_id", "seq", F.lit(None).cast("string").alias("seller_id"),
                         F.lit(None).cast(MONEY).alias("amount"), "outcome")
    ).unionByName(
        results.select("call_id", "seq", "seller_id", F.lit(None).cast(MONEY).alias("amount"), "outcome")
    )
    moves = events.select("seller_id", "seq", F.col("d_available").alias("available"), F.col("d_reserved").alias("reserved"))
    moves = moves.unionByName(assessed.where("outcome = 'accepted'").select(
        "seller_id", "seq", (-F.col("amount")).alias("available"), F.col("amount").alias("reserved")))
    done = ("accepted", "approved", "rejected", "paid", "failed")
    refused = report.where(~F.col("outcome").isin(*done)).select("call_id", "seq", F.col("outcome").alias("reason"))
    return Result("balances", balances=balances, withdrawal_requests=requests_after, seller_payouts=payouts,
                  moves=moves, refused=refused,
                  calls=report, ledger=withdrawal_debits(requests_after.join(
                      finished.where(F.col("outcome") == "paid").select(F.col("request_id").alias("id")), "id",
                      "left_semi")))


def _request_walk_sql() -> str:
    from souk.operators import sql_snippets as S

    return "WITH RECURSIVE " + S.calls_cte([K.WITHDRAWAL_REQUEST]) + f""", ordered AS (
  SELECT row_number() OVER (ORDER BY c.seq) AS rn, c.call_id, c.seq,
         CASE WHEN {S.number('amount')} > 0 AND {S.number('amount')} = round({S.number('amount')}, 2)
                   AND {S.number('amount')} < 10000000000 THEN {S.number('amount')}::DECIMAL(12,2) END AS amount,
         s.seller_id, s.is_verified, w.seller_id IS NOT NULL AS has_wallet, coalesce(w.available_balance, 0) AS available,
         EXISTS (SELECT 1 FROM withdrawal_requests r WHERE r.seller_id = s.seller_id
                 AND r.status IN ('pending', 'processing')) AS open_before
  FROM calls c
  LEFT JOIN (SELECT user_id, min(id) AS seller_id, arg_min(is_verified, id) AS is_verified FROM sellers GROUP BY user_id) s
    ON s.user_id = c.actor_id
  LEFT JOIN seller_wallets w ON w.seller_id = s.seller_id
), walk AS (
  SELECT 0::BIGINT AS rn, []::STRUCT(seller VARCHAR, amount DECIMAL(12,2))[] AS taken, NULL::VARCHAR AS outcome
  UNION ALL
  SELECT o.rn,
         CASE WHEN x.outcome = 'accepted' THEN list_append(w.taken, {{'seller': o.seller_id, 'amount': o.amount}})
              ELSE w.taken END, x.outcome
  FROM walk w JOIN ordered o ON o.rn = w.rn + 1,
  LATERAL (SELECT coalesce(list_sum([t.amount FOR t IN w.taken IF t.seller = o.seller_id]), 0) AS reserved,
                  len([t FOR t IN w.taken IF t.seller = o.seller_id]) > 0 AS opened) b,
  LATERAL (SELECT CASE WHEN o.amount IS NULL THEN 'invalid_amount' WHEN o.seller_id IS NULL THEN 'not_a_seller'
                       WHEN o.is_verified = false THEN 'not_verified' WHEN NOT o.has_wallet THEN 'no_wallet'
                       WHEN o.available - b.reserved < o.amount THEN 'insufficient_balance'
                       WHEN o.open_before OR b.opened THEN 'open_request_exists'
                       ELSE 'accepted' END AS outcome) x
)
SELECT o.call_id, o.seq, o.seller_id, o.amount, w.outcome FROM walk w JOIN ordered o USING (rn)
"""


REQUEST_WITHDRAWALS_WALK_SQL = _request_walk_sql()
