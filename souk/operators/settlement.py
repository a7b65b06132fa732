"""Payments and settlement: carts, gateway records, checkouts, stock, escrow and ledger.

The gateway is never called from a task: its requests are rows we emit and
its responses are rows of the call log. Per-checkout rules that the web
handler enforced one request at a time ("first accepted payment wins",
"latest reference before the payment") become window and group operations
keyed by checkout, so every checkout is assessed in one pass over the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.keys import derived_id, utc_wall_time
from souk.functions.money import MONEY, commission, hold_until, minor_units, total
from souk.operators.common import first_per_key
from souk.operators.result import Result
from souk.operators.sequence import last_before
from souk.session import ensure_checkpoint_dir
from souk.sources import calls as K
from souk.sources.tables import Tables

CURRENCY = "NGN"


# --- gateway records ------------------------------------------------------------------------

def screen_payments(api_calls: DataFrame, currency: str = CURRENCY, calls: DataFrame | None = None) -> DataFrame:
    """Screen landed transaction records; ``outcome`` is 'passed' or the first failed check.

    ``calls`` may carry distinct calls already read for several routes.
    """
    calls = K.distinct_calls(api_calls, K.GATEWAY_VERIFY) if calls is None else calls.where(
        F.col("route") == K.GATEWAY_VERIFY)
    outcome = (
        F.when(~J.is_object("v"), "malformed_body")
        .when(F.coalesce(J.text("v", "$.status") != "success", F.lit(True)), "not_success")
        .when(F.coalesce(J.text("v", "$.currency") != currency, F.lit(True)), "wrong_currency")
        .when(~J.given("v", "$.metadata.checkoutId"), "no_checkout_id")
        .otherwise("passed")
    )
    return calls.select(
        "call_id", "seq", "received_at",
        J.text("v", "$.reference").alias("reference"),
        J.text("v", "$.metadata.checkoutId").alias("checkout_id"),
        J.whole_number("v", "$.amount").try_cast("long").alias("amount"),
        outcome.alias("outcome"),
    )


SCREEN_PAYMENTS_SQL = """
WITH calls AS (
  SELECT call_id, any_value(seq) AS seq, any_value(body) AS body
  FROM api_calls WHERE route = 'GATEWAY transaction.verify' GROUP BY call_id
), parsed AS (
  SELECT call_id, seq,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM calls
)
SELECT call_id, seq, json_extract_string(j, '$.reference') AS reference, json_extract_string(j, '$.metadata.checkoutId') AS checkout_id,
       CASE WHEN json_type(json_extract(j, '$.amount')) IN ('UBIGINT', 'BIGINT') THEN (json_extract_string(j, '$.amount'))::BIGINT
            WHEN json_type(json_extract(j, '$.amount')) = 'DOUBLE' AND (json_extract_string(j, '$.amount'))::DOUBLE = floor((json_extract_string(j, '$.amount'))::DOUBLE)
              THEN (json_extract_string(j, '$.amount'))::DOUBLE::BIGINT
            WHEN json_type(json_extract(j, '$.amount')) = 'VARCHAR' AND TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10)) IS NOT NULL
                 AND TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10)))
              THEN TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10))::BIGINT END AS amount,
       CASE WHEN j IS NULL THEN 'malformed_body'
            WHEN coalesce(json_type(json_extract(j, '$.status')) <> 'VARCHAR' OR json_extract_string(j, '$.status') <> 'success', true) THEN 'not_success'
            WHEN coalesce(json_type(json_extract(j, '$.currency')) <> 'VARCHAR' OR json_extract_string(j, '$.currency') <> 'NGN', true) THEN 'wrong_currency'
            WHEN json_extract(j, '$.metadata.checkoutId') IS NULL OR json_type(json_extract(j, '$.metadata.checkoutId')) = 'NULL'
                 OR (json_type(json_extract(j, '$.metadata.checkoutId')) = 'VARCHAR' AND json_extract_string(j, '$.metadata.checkoutId') = '')
              THEN 'no_checkout_id'
            ELSE 'passed' END AS outcome
FROM parsed
"""


def payment_initializations(api_calls: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """Gateway initializations with a JSON body: checkout_id, reference, access_code, seq, received_at."""
    calls = K.distinct_calls(api_calls, K.GATEWAY_INIT) if calls is None else calls.where(
        F.col("route") == K.GATEWAY_INIT)
    calls = calls.where(J.is_object("v"))
    return calls.select(
        J.text("v", "$.checkoutId").alias("checkout_id"),
        J.text("v", "$.reference").alias("reference"),
        J.text("v", "$.access_code").alias("access_code"),
        "seq", "received_at",
    )


def lines_per_checkout(order_lines: DataFrame, named: DataFrame) -> DataFrame:
    """Number of lines of the checkouts in ``named``; other lines are left out before any shuffle of lines they feed."""
    lines = order_lines.select("checkout_id").join(named.select("checkout_id"), "checkout_id", "left_semi")
    return lines.groupBy("checkout_id").agg(F.count(F.lit(1)).alias("line_count"))


def _passed(gateway: DataFrame) -> DataFrame:
    return screen_payments(gateway, calls=gateway).where(F.col("outcome") == "passed").select(
        "call_id", "seq", "received_at", "checkout_id", "reference", "amount"
    )


def referenced_payments(api_calls: DataFrame, gateway: DataFrame | None = None) -> DataFrame:
    """Payments that pass the screening, each with the latest initialization of its checkout before it.

    Payments and initializations are unioned and the latest initialization is
    carried forward per checkout (split by seq buckets, so one heavily paid
    checkout is not one task). ``latest_init`` is NULL where there is none.
    """
    if gateway is None:
        gateway = K.distinct_calls(api_calls, K.GATEWAY_VERIFY, K.GATEWAY_INIT)
    inits = payment_initializations(api_calls, calls=gateway).where(F.col("checkout_id").isNotNull())
    events = _passed(gateway).withColumn("init_reference", F.lit(None).cast("string")).unionByName(
        inits.select(
            F.lit(None).cast("string").alias("call_id"), "seq",
            F.lit(None).cast("timestamp").alias("received_at"), "checkout_id",
            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("long").alias("amount"),
            F.col("reference").alias("init_reference"),
        )
    )
    init_ref = F.when(F.col("call_id").isNull(), F.struct(F.col("init_reference").alias("r")))
    return last_before(events, "checkout_id", "seq", init_ref, "latest_init").where(
        F.col("call_id").isNotNull()).drop("init_reference")


def match_payments(t: Tables, api_calls: DataFrame | None = None, payments: DataFrame | None = None) -> DataFrame:
    """Label every screened payment against its checkout, in seq order per checkout.

    The checkout's reference at a payment is the latest initialization before
    it, else the stored one. The first payment per checkout that passes every
    check is the only one accepted. ``payments`` may hold the result of
    :func:`referenced_payments` when it is stored already.
    """
    log = api_calls if api_calls is not None else t.api_calls
    named = payments
    if payments is None:
        # One scan and one de-duplication serve both gateway routes.
        gateway = K.distinct_calls(log, K.GATEWAY_VERIFY, K.GATEWAY_INIT)
        named, payments = _passed(gateway), referenced_payments(log, gateway)
    checkouts = t.checkouts.select(
        F.col("id").alias("checkout_id"), F.lit(True).alias("found"),
        (F.col("payment_status") == "paid").alias("stored_paid"),
        F.col("gateway_reference").alias("stored_reference"), "total_amount",
    ).join(lines_per_checkout(t.order_lines, named), "checkout_id", "left")
    assessed = payments.join(checkouts, "checkout_id", "left")
    ref_now = F.when(F.col("latest_init").isNotNull(), F.col("latest_init.r")).otherwise(F.col("stored_reference"))
    assessed = assessed.withColumn("checkout_reference", ref_now)
    found = F.coalesce(F.col("found"), F.lit(False))
    stored_paid = F.coalesce(F.col("stored_paid"), F.lit(False))
    ref_ok = F.coalesce(F.col("reference") == F.col("checkout_reference"), F.lit(False))
    amount_ok = F.coalesce(
        F.col("amount").cast("decimal(38,0)") == (F.col("total_amount") * 100), F.lit(False)
    )
    has_lines = F.coalesce(F.col("line_count"), F.lit(0)) > 0
    ok = found & ~stored_paid & ref_ok & amount_ok & has_lines
    assessed = first_per_key(assessed, ["checkout_id"], ok, "accepted_seq")
    outcome = (
        F.when(~found, "checkout_not_found")
        .when(stored_paid | F.coalesce(F.col("accepted_seq") < F.col("seq"), F.lit(False)), "already_processed")
        .when(~ref_ok, "reference_mismatch")
        .when(~amount_ok, "amount_mismatch")
        .when(~has_lines, "no_lines")
        .otherwise("accepted")
    )
    return assessed.select("call_id", "seq", "received_at", "checkout_id", outcome.alias("outcome"))


_MATCH_SQL_BODY = """
passed AS (
  SELECT * FROM (""" + SCREEN_PAYMENTS_SQL + """) WHERE outcome = 'passed'
), inits AS (
  SELECT call_id, any_value(seq) AS seq, any_value(body)::JSON AS j FROM api_calls
  WHERE route = 'GATEWAY transaction.initialize' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  GROUP BY call_id
), refs AS (
  SELECT p.call_id,
         (SELECT json_extract_string(i.j, '$.reference') FROM inits i WHERE json_extract_string(i.j, '$.checkoutId') = p.checkout_id AND i.seq < p.seq
          ORDER BY i.seq DESC LIMIT 1) AS init_ref,
         EXISTS (SELECT 1 FROM inits i WHERE json_extract_string(i.j, '$.checkoutId') = p.checkout_id AND i.seq < p.seq) AS has_init
  FROM passed p
), facts AS (
  SELECT p.*, c.id IS NOT NULL AS found, coalesce(c.payment_status = 'paid', false) AS stored_paid,
         CASE WHEN r.has_init THEN r.init_ref ELSE c.gateway_reference END AS ref_now,
         c.total_amount, (SELECT count(*) FROM order_lines o WHERE o.checkout_id = p.checkout_id) AS line_count
  FROM passed p JOIN refs r USING (call_id) LEFT JOIN checkouts c ON c.id = p.checkout_id
), flags AS (
  SELECT *, coalesce(reference = ref_now, false) AS ref_ok,
         coalesce(amount::DECIMAL(38,0) = total_amount * 100, false) AS amount_ok FROM facts
), firsts AS (
  SELECT *, min(CASE WHEN found AND NOT stored_paid AND ref_ok AND amount_ok AND line_count > 0 THEN seq END)
              OVER (PARTITION BY checkout_id) AS accepted_seq FROM flags
), matched AS (
  SELECT call_id, seq, checkout_id,
         CASE WHEN NOT found THEN 'checkout_not_found'
              WHEN stored_paid OR coalesce(accepted_seq < seq, false) THEN 'already_processed'
              WHEN NOT ref_ok THEN 'reference_mismatch'
              WHEN NOT amount_ok THEN 'amount_mismatch'
              WHEN line_count = 0 THEN 'no_lines'
              ELSE 'accepted' END AS outcome
  FROM firsts
)"""

MATCH_PAYMENTS_SQL = "WITH " + _MATCH_SQL_BODY + "\nSELECT call_id, seq, checkout_id, outcome FROM matched"


# --- settlement -----------------------------------------------------------------------------

def accepted_payments(t: Tables, api_calls: DataFrame | None = None) -> DataFrame:
    """(checkout_id, payment_verified_at): the one accepted payment of each settled checkout."""
    matched = match_payments(t, api_calls).where(F.col("outcome") == "accepted")
    return matched.select("checkout_id", F.col("received_at").alias("payment_verified_at"))


def settled_lines(t: Tables, accepted: DataFrame) -> DataFrame:
    """Order lines of the settled checkouts, with the verification time."""
    return t.order_lines.join(accepted, "checkout_id")


def settlement_summary(t: Tables, accepted: DataFrame) -> DataFrame:
    lines = settled_lines(t, accepted).groupBy("checkout_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        total(F.col("commission_amount")).alias("commission_total"),
        total(F.col("seller_earning")).alias("earning_total"),
    )
    checkouts = t.checkouts.select(F.col("id").alias("checkout_id"), "user_id", "total_amount")
    return accepted.join(checkouts, "checkout_id").join(lines, "checkout_id").select(
        "checkout_id", "user_id", "payment_verified_at", "total_amount", "line_count",
        "commission_total", "earning_total",
    )


def adjust_stock(products: DataFrame, lines: DataFrame, sign: int = -1) -> DataFrame:
    """Per product: stored stock, quantity sold (summed over repeated lines) and the new stock."""
    sold = lines.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("sold"))
    stock = products.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("old_stock"))
    return stock.join(sold, "product_id").select(
        "product_id", "old_stock", "sold",
        (F.col("old_stock").cast("long") + F.lit(sign) * F.col("sold")).alias("new_stock"),
    )


def wallet_deltas(lines: DataFrame) -> DataFrame:
    """Per seller: increase of the pending balance and of lifetime sales, and the line count."""
    return lines.groupBy("seller_id").agg(
        total(F.col("seller_earning")).alias("pending_delta"),
        total(F.col("subtotal")).alias("sales_delta"),
        F.count(F.lit(1)).alias("lines"),
    )


def hold_earnings(lines: DataFrame, verified_col: str = "payment_verified_at", extra: tuple[str, ...] = ()) -> DataFrame:
    """One escrow hold per paid line, available 192 hours after the payment was verified; ``extra`` columns stay."""
    return lines.select(
        F.col("id").alias("order_id"), "seller_id", F.col("seller_earning").alias("amount"),
        hold_until(F.col(verified_col)).alias("available_at"), *extra,
    )


def paid_lines(t: Tables, verified_only: bool = False) -> DataFrame:
    """Lines of checkouts stored as paid (and, optionally, with a verification time)."""
    paid = t.checkouts.where(F.col("payment_status") == "paid")
    if verified_only:
        paid = paid.where(F.col("payment_verified_at").isNotNull())
    paid = paid.select(F.col("id").alias("checkout_id"), "payment_verified_at")
    return t.order_lines.join(paid, "checkout_id")


def snapshot_holds(t: Tables) -> DataFrame:
    """Escrow holds implied by the snapshot: one per line of a verified paid checkout."""
    return hold_earnings(paid_lines(t, verified_only=True))


HOLD_EARNINGS_SQL = """
SELECT o.id AS order_id, o.seller_id, o.seller_earning AS amount,
       c.payment_verified_at + INTERVAL 192 HOUR AS available_at
FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id
WHERE c.payment_status = 'paid' AND c.payment_verified_at IS NOT NULL
"""

LEDGER_COLUMNS = ["source_id", "source_type", "entry_type", "beneficiary_type", "seller_id",
                  "order_id", "amount", "created_at"]


def sale_credits(lines: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Two credits per paid line: the seller's earning and the platform's commission."""
    postings = F.array(
        F.struct(F.lit("seller_sale").alias("source_type"), F.lit("seller").alias("beneficiary_type"),
                 F.col("seller_earning").alias("amount")),
        F.struct(F.lit("commission").alias("source_type"), F.lit("platform").alias("beneficiary_type"),
                 F.col("commission_amount").alias("amount")),
    )
    return lines.select(
        F.col("id").alias("source_id"), "seller_id", F.col("id").alias("order_id"),
        F.col(created_col).alias("created_at"), F.inline(postings),
    ).select(
        "source_id", "source_type", F.lit("credit").alias("entry_type"), "beneficiary_type",
        "seller_id", "order_id", "amount", "created_at",
    )


def withdrawal_debits(withdrawals: DataFrame) -> DataFrame:
    """One debit per paid withdrawal, dated at its processing time as UTC wall time."""
    return withdrawals.where(F.col("status") == "paid").select(
        F.col("id").alias("source_id"), F.lit("withdrawal").alias("source_type"),
        F.lit("debit").alias("entry_type"), F.lit("seller").alias("beneficiary_type"),
        "seller_id", F.lit(None).cast("string").alias("order_id"), "amount",
        utc_wall_time("processed_at").alias("created_at"),
    )


def ledger_entries(t: Tables) -> DataFrame:
    """The earnings ledger rebuilt from paid lines and paid withdrawals."""
    return sale_credits(paid_lines(t)).unionByName(withdrawal_debits(t.withdrawal_requests))


LEDGER_ENTRIES_SQL = """
SELECT o.id AS source_id, 'seller_sale' AS source_type, 'credit' AS entry_type, 'seller' AS beneficiary_type,
       o.seller_id, o.id AS order_id, o.seller_earning AS amount, o.created_at
FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id WHERE c.payment_status = 'paid'
UNION ALL
SELECT o.id, 'commission', 'credit', 'platform', o.seller_id, o.id, o.commission_amount, o.created_at
FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id WHERE c.payment_status = 'paid'
UNION ALL
SELECT id, 'withdrawal', 'debit', 'seller', seller_id, NULL, amount, timezone('UTC', processed_at)
FROM withdrawal_requests WHERE status = 'paid'
"""


def order_confirmation_message(checkout_id: Column, full_name: Column) -> Column:
    return F.format_string(
        "Hello %s, thank you for your order. Payment for order %s is confirmed and the seller "
        "is preparing it.", F.coalesce(full_name, F.lit("there")), checkout_id,
    )


def order_confirmations(t: Tables, settled: DataFrame) -> DataFrame:
    """Outbox rows: one confirmation per settled checkout whose buyer exists."""
    buyers = t.users.select(F.col("id").alias("user_id"), "email", "full_name")
    return settled.select("checkout_id", "user_id").join(buyers, "user_id").select(
        "checkout_id", "user_id", "email", "full_name",
        order_confirmation_message(F.col("checkout_id"), F.col("full_name")).alias("message"),
    )


def settle_payments(t: Tables, api_calls: DataFrame | None = None, persist: bool = True,
                    matched: DataFrame | None = None) -> Result:
    """Settle every checkout with an accepted payment, producing all the tables it changes.

    ``matched`` may hold the labelled payments when they are known already.

    The accepted payments feed every output, so they are computed once and
    checkpointed (lineage cut in the cluster's checkpoint folder) before the
    outputs fan out.
    """
    log = api_calls if api_calls is not None else t.api_calls
    matched = match_payments(t, log) if matched is None else matched
    accepted = matched.where(F.col("outcome") == "accepted").select(
        "checkout_id", F.col("received_at").alias("payment_verified_at")
    )
    if persist:
        ensure_checkpoint_dir(accepted.sparkSession)
        accepted = accepted.checkpoint(eager=True)
    settled = settlement_summary(t, accepted)
    lines = settled_lines(t, accepted)
    paid = accepted.select(F.col("checkout_id").alias("id"), F.col("payment_verified_at").alias("settled_at"))
    settled_now = F.col("settled_at").isNotNull()
    checkouts = (
        t.checkouts.join(paid, "id", "left")
        .withColumn("payment_status", F.when(settled_now, F.lit("paid")).otherwise(F.col("payment_status")))
        .withColumn("order_status", F.when(settled_now, F.lit("processing")).otherwise(F.col("order_status")))
        .withColumn("payment_verified_at", F.coalesce("settled_at", "payment_verified_at"))
        .select(*t.checkouts.columns)
    )
    stock = adjust_stock(t.products, lines)
    products = (
        t.products.join(stock.select(F.col("product_id").alias("id"), "new_stock"), "id", "left")
        .withColumn("stock_quantity", F.coalesce(F.col("new_stock").cast("int"), F.col("stock_quantity")))
        .select(*t.products.columns)
    )
    deltas = wallet_deltas(lines)
    wallets = (
        t.seller_wallets.join(deltas, "seller_id", "left")
        .withColumn("pending_balance", (F.col("pending_balance") + F.coalesce("pending_delta", F.lit(0))).cast(MONEY))
        .withColumn("lifetime_sales", (F.col("lifetime_sales") + F.coalesce("sales_delta", F.lit(0))).cast(MONEY))
        .select(*t.seller_wallets.columns)
    )
    holds = hold_earnings(lines)
    credits = sale_credits(lines.withColumn("posted_at", utc_wall_time("payment_verified_at")),
                           created_col="posted_at")
    rejects = matched.where(F.col("outcome") != "accepted").select("call_id", "checkout_id", F.col("outcome").alias("reason"))
    return Result(
        "settled", settled=settled, checkouts=checkouts, products=products, stock=stock,
        wallet_deltas=deltas, seller_wallets=wallets, holds=holds, ledger=credits,
        outbox=order_confirmations(t, settled), rejects=rejects,
    )


_SETTLED_SQL = "WITH " + _MATCH_SQL_BODY + """,
accepted AS (
  SELECT m.checkout_id, a.received_at AS payment_verified_at
  FROM matched m JOIN (SELECT call_id, any_value(received_at) AS received_at FROM api_calls GROUP BY call_id) a
    USING (call_id)
  WHERE m.outcome = 'accepted'
), settled_lines AS (
  SELECT o.* FROM order_lines o JOIN accepted USING (checkout_id)
)"""

SETTLE_PAYMENTS_SQL = _SETTLED_SQL + """
SELECT a.checkout_id, c.user_id, a.payment_verified_at, c.total_amount, count(*)::BIGINT AS line_count,
       sum(o.commission_amount)::DECIMAL(22,2) AS commission_total,
       sum(o.seller_earning)::DECIMAL(22,2) AS earning_total
FROM accepted a JOIN checkouts c ON c.id = a.checkout_id JOIN order_lines o ON o.checkout_id = a.checkout_id
GROUP BY a.checkout_id, c.user_id, a.payment_verified_at, c.total_amount
"""

ADJUST_STOCK_SQL = _SETTLED_SQL + """
SELECT p.id AS product_id, p.stock_quantity AS old_stock, s.sold::BIGINT AS sold,
       (p.stock_quantity - s.sold)::BIGINT AS new_stock
FROM products p JOIN (SELECT product_id, sum(quantity) AS sold FROM settled_lines GROUP BY product_id) s
  ON s.product_id = p.id
"""

WALLET_DELTAS_SQL = _SETTLED_SQL + """
SELECT seller_id, sum(seller_earning)::DECIMAL(22,2) AS pending_delta, sum(subtotal)::DECIMAL(22,2) AS sales_delta,
       count(*)::BIGINT AS lines
FROM settled_lines GROUP BY seller_id
"""

ORDER_CONFIRMATIONS_KEYS_SQL = _SETTLED_SQL + """
SELECT a.checkout_id, c.user_id, u.email, u.full_name
FROM accepted a JOIN checkouts c ON c.id = a.checkout_id JOIN users u ON u.id = c.user_id
"""


# --- carts ----------------------------------------------------------------------------------

def price_carts(t: Tables, api_calls: DataFrame | None = None,
                as_of: Callable[[DataFrame], DataFrame] | None = None) -> Result:
    """Price cart requests into pending checkouts and lines; one bad item rejects the whole cart.

    ``as_of`` may bring the items' price, status and stock to their values at the cart's seq.

    Items are exploded with their position and joined to products and
    sellers in one shuffle join; the first failing item's reason per cart is
    ``min_by(reason, pos)``, an aggregate that combines partially per task.
    """
    log = api_calls if api_calls is not None else t.api_calls
    calls = K.distinct_calls(log, K.CART_INIT)
    items = F.try_variant_get(F.col("v"), "$.items", "array<variant>")
    carts = calls.select(
        "call_id", "seq", "received_at", F.col("actor_id").alias("user_id"),
        F.when(J.is_object("v"), items).alias("items"),
    )
    header_reason = (
        F.when(F.col("user_id").isNull(), "unauthenticated")
        .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, "empty_cart")
    )
    carts = carts.withColumn("header_reason", header_reason)
    exploded = carts.where(F.col("header_reason").isNull()).select(
        "call_id", "seq", F.posexplode("items").alias("pos", "item")
    ).select(
        "call_id", "seq", "pos",
        F.when(J.given("item", "$.product_id"), J.text("item", "$.product_id")).alias("product_id"),
        J.digits_or_whole_number("item", "$.quantity").alias("qty"),
    )
    products = t.products.select(
        F.col("id").alias("product_id"), "price", "status", "stock_quantity", "seller_id",
    ).join(
        t.sellers.select(F.col("id").alias("seller_id"), "commission_rate", F.lit(True).alias("known")), "seller_id"
    )
    priced = exploded.join(products, "product_id", "left")
    if as_of is not None:
        priced = as_of(priced)
    qty_ok = F.coalesce(F.col("qty") > 0, F.lit(False))
    reason = (
        F.when(F.col("product_id").isNull() | ~qty_ok, "invalid_item")
        .when(F.col("known").isNull(), "product_not_found")
        .when(F.coalesce(F.col("status") != "approved", F.lit(True)), "product_unavailable")
        .when(F.coalesce(F.col("stock_quantity"), F.lit(0)) < F.col("qty"), "insufficient_stock")
    )
    quantity = F.col("qty").try_cast("int")
    subtotal = (F.col("price") * quantity).try_cast(MONEY)
    priced = priced.select(
        "call_id", "pos", "product_id", "seller_id", reason.alias("reason"),
        quantity.alias("quantity"), F.col("price").alias("unit_price"), subtotal.alias("subtotal"),
        commission(subtotal, F.col("commission_rate")).alias("commission_amount"),
    ).withColumn("seller_earning", (F.col("subtotal") - F.col("commission_amount")).cast(MONEY))
    per_cart = priced.groupBy("call_id").agg(
        F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("pos"))).alias("item_reason"),
        F.sum("subtotal").alias("cart_total"),
        F.count(F.lit(1)).alias("item_count"),
    )
    assessed = carts.join(per_cart, "call_id", "left").withColumn(
        "outcome", F.coalesce("header_reason", "item_reason", F.lit("accepted"))
    )
    accepted = F.col("outcome") == "accepted"
    report = assessed.select(
        "call_id", "seq", "user_id", "outcome",
        F.when(accepted, derived_id("checkout", "call_id")).alias("checkout_id"),
        F.when(accepted, F.col("cart_total")).try_cast(MONEY).alias("total_amount"),
        F.when(accepted, F.col("item_count")).cast("int").alias("n_lines"),
    )
    ok = report.where(accepted)
    created = utc_wall_time("received_at")
    checkouts = assessed.where(accepted).select(
        derived_id("checkout", "call_id").alias("id"), "user_id",
        F.col("cart_total").try_cast(MONEY).alias("total_amount"),
        F.lit("pending").alias("payment_status"), F.lit("processing").alias("order_status"),
        F.lit(None).cast("string").alias("gateway_reference"), created.alias("created_at"),
        created.alias("updated_at"), F.lit(None).cast("string").alias("gateway_access_code"),
        F.lit(None).cast("timestamp").alias("payment_initialized_at"),
        F.lit(None).cast("timestamp").alias("payment_verified_at"),
    )
    lines = priced.join(ok.select("call_id", "checkout_id"), "call_id").join(
        calls.select("call_id", "received_at"), "call_id"
    ).select(
        derived_id("order_line", "call_id", "pos").alias("id"), "checkout_id", "product_id", "seller_id",
        "quantity", "unit_price", "subtotal", "commission_amount", "seller_earning",
        utc_wall_time("received_at").alias("created_at"),
    )
    rejects = report.where(~accepted).select("call_id", F.col("outcome").alias("reason"))
    return Result("report", report=report, checkouts=checkouts, order_lines=lines, rejects=rejects)


# --- payment starts -------------------------------------------------------------------------

def attach_payment_references(t: Tables, api_calls: DataFrame | None = None) -> Result:
    """Latest gateway reference, access code and start time per initialized checkout."""
    log = api_calls if api_calls is not None else t.api_calls
    inits = payment_initializations(log)
    latest = inits.groupBy("checkout_id").agg(
        F.max_by(F.struct("reference", "access_code", "received_at"), F.col("seq")).alias("w")
    )
    known = latest.join(t.checkouts.select(F.col("id").alias("checkout_id")), "checkout_id", "left_semi")
    report = known.select(
        "checkout_id", F.col("w.reference").alias("gateway_reference"),
        F.col("w.access_code").alias("gateway_access_code"),
        F.col("w.received_at").alias("payment_initialized_at"),
    )
    upd = report.withColumnRenamed("checkout_id", "id").withColumn("started", F.lit(True))
    checkouts = (
        t.checkouts.alias("c").join(upd.alias("u"), "id", "left")
        .select(
            *[
                F.when(F.col("u.started"), F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                if c in ("gateway_reference", "gateway_access_code", "payment_initialized_at")
                else F.col(f"c.{c}")
                for c in t.checkouts.columns
            ]
        )
    )
    return Result("report", report=report, checkouts=checkouts)


ATTACH_PAYMENT_REFERENCES_SQL = """
WITH inits AS (
  SELECT call_id, any_value(seq) AS seq, any_value(received_at) AS received_at, any_value(body)::JSON AS j
  FROM api_calls
  WHERE route = 'GATEWAY transaction.initialize' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  GROUP BY call_id
), latest AS (
  SELECT json_extract_string(j, '$.checkoutId') AS checkout_id, arg_max(json_extract_string(j, '$.reference'), seq) AS gateway_reference,
         arg_max(json_extract_string(j, '$.access_code'), seq) AS gateway_access_code, arg_max(received_at, seq) AS payment_initialized_at
  FROM inits GROUP BY 1
)
SELECT l.* FROM latest l WHERE l.checkout_id IN (SELECT id FROM checkouts)
"""


def payable_checkouts(t: Tables, api_calls: DataFrame | None = None) -> DataFrame:
    """Assess each payment start against the snapshot and build the gateway request for payable ones."""
    log = api_calls if api_calls is not None else t.api_calls
    calls = K.distinct_calls(log, K.PAYMENT_INIT).select(
        "call_id", "actor_id", J.text("v", "$.checkoutId").alias("checkout_id")
    )
    checkouts = t.checkouts.select(
        F.col("id").alias("checkout_id"), F.col("user_id").alias("actor_id"), "payment_status", "total_amount",
        F.lit(True).alias("owned"),
    ).join(lines_per_checkout(t.order_lines, calls), "checkout_id", "left")
    emails = t.users.select(F.col("id").alias("actor_id"), "email")
    assessed = calls.join(checkouts, ["checkout_id", "actor_id"], "left").join(emails, "actor_id", "left")
    outcome = (
        F.when(F.col("owned").isNull(), "not_found")
        .when(F.col("payment_status") == "paid", "already_paid")
        .when(F.coalesce(F.col("line_count"), F.lit(0)) == 0, "no_lines")
        .otherwise("payable")
    )
    payable = outcome == "payable"
    return assessed.select(
        "call_id", "checkout_id", outcome.alias("outcome"),
        F.when(payable, F.col("email")).alias("email"),
        F.when(payable, minor_units(F.col("total_amount"))).alias("amount_minor"),
        F.when(payable, F.struct(F.col("checkout_id").alias("checkoutId"), F.col("actor_id").alias("userId")))
        .alias("metadata"),
    )


PAYABLE_CHECKOUTS_SQL = """
WITH calls AS (
  SELECT call_id, any_value(actor_id) AS actor_id, any_value(body) AS body FROM api_calls
  WHERE route = 'POST /payments/initialize' GROUP BY call_id
), parsed AS (
  SELECT call_id, actor_id,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_extract_string(body::JSON, '$.checkoutId') END AS checkout_id
  FROM calls
), assessed AS (
  SELECT p.*, c.id IS NOT NULL AS owned, c.payment_status, c.total_amount,
         (SELECT count(*) FROM order_lines o WHERE o.checkout_id = c.id) AS n, u.email
  FROM parsed p LEFT JOIN checkouts c ON c.id = p.checkout_id AND c.user_id = p.actor_id
  LEFT JOIN users u ON u.id = p.actor_id
), labelled AS (
  SELECT *, CASE WHEN NOT owned THEN 'not_found' WHEN payment_status = 'paid' THEN 'already_paid'
                 WHEN n = 0 THEN 'no_lines' ELSE 'payable' END AS outcome FROM assessed
)
SELECT call_id, checkout_id, outcome,
       CASE WHEN outcome = 'payable' THEN email END AS email,
       CASE WHEN outcome = 'payable' THEN (total_amount * 100)::BIGINT END AS amount_minor,
       CASE WHEN outcome = 'payable' THEN struct_pack(checkoutId := checkout_id, userId := actor_id) END AS metadata
FROM labelled
"""


def cancel_checkouts(t: Tables, api_calls: DataFrame | None = None, restock: bool = False) -> Result:
    """Cancel unpaid checkouts on their owner's request: the first valid call per checkout wins."""
    log = api_calls if api_calls is not None else t.api_calls
    calls = K.distinct_calls(log, K.CHECKOUT_CANCEL).select(
        "call_id", "seq", "actor_id", J.text("v", "$.checkoutId").alias("checkout_id")
    )
    owned = t.checkouts.select(
        F.col("id").alias("checkout_id"), F.col("user_id").alias("actor_id"), "payment_status",
        F.lit(True).alias("owned"),
    )
    assessed = calls.join(owned, ["checkout_id", "actor_id"], "left")
    is_owned = F.coalesce(F.col("owned"), F.lit(False))
    unpaid = F.coalesce(F.col("payment_status") != "paid", F.lit(True))
    firsts = assessed.where(is_owned & unpaid).groupBy("checkout_id").agg(F.min("seq").alias("cancel_seq"))
    assessed = assessed.join(firsts, "checkout_id", "left")
    outcome = (
        F.when(~is_owned, "not_found")
        .when(~unpaid, "already_paid")
        .when(F.col("seq") > F.col("cancel_seq"), "not_found")
        .otherwise("cancelled")
    )
    report = assessed.select("call_id", "seq", "checkout_id", outcome.alias("outcome"))
    gone = report.where(F.col("outcome") == "cancelled").select(F.col("checkout_id").alias("id"))
    checkouts = t.checkouts.join(gone, "id", "left_anti")
    lines = t.order_lines.join(gone.withColumnRenamed("id", "checkout_id"), "checkout_id", "left_anti")
    out = Result("report", report=report, checkouts=checkouts, order_lines=lines)
    if restock:
        removed = t.order_lines.join(gone.withColumnRenamed("id", "checkout_id"), "checkout_id", "left_semi")
        out["stock"] = adjust_stock(t.products, removed, sign=+1)
    return out


CANCEL_CHECKOUTS_SQL = """
WITH calls AS (
  SELECT call_id, any_value(seq) AS seq, any_value(actor_id) AS actor_id, any_value(body) AS body FROM api_calls
  WHERE route = 'DELETE /payments/checkout/:checkoutId' GROUP BY call_id
), parsed AS (
  SELECT call_id, seq, actor_id,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_extract_string(body::JSON, '$.checkoutId') END AS checkout_id
  FROM calls
), assessed AS (
  SELECT p.*, c.id IS NOT NULL AS owned, coalesce(c.payment_status <> 'paid', true) AS unpaid
  FROM parsed p LEFT JOIN checkouts c ON c.id = p.checkout_id AND c.user_id = p.actor_id
), firsts AS (
  SELECT *, min(CASE WHEN owned AND unpaid THEN seq END) OVER (PARTITION BY checkout_id) AS cancel_seq FROM assessed
)
SELECT call_id, seq, checkout_id,
       CASE WHEN NOT owned THEN 'not_found' WHEN NOT unpaid THEN 'already_paid'
            WHEN seq > cancel_seq THEN 'not_found' ELSE 'cancelled' END AS outcome
FROM firsts
"""


# --- escrow ---------------------------------------------------------------------------------

RELEASE_LAST_RUN = dt.datetime(2026, 11, 30, 1, 0, 0, tzinfo=dt.timezone.utc)
RELEASE_AS_OF = dt.datetime(2026, 12, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def release_earnings(t: Tables, holds: DataFrame | None = None, last_run: dt.datetime = RELEASE_LAST_RUN,
                     as_of: dt.datetime = RELEASE_AS_OF) -> Result:
    """Move holds maturing in (last_run, as_of] from pending to available, per seller."""
    holds = holds if holds is not None else snapshot_holds(t)
    due = holds.where((F.col("available_at") > F.lit(last_run)) & (F.col("available_at") <= F.lit(as_of)))
    per_seller = due.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("released_holds"), total(F.col("amount")).alias("released_amount")
    )
    wallets = t.seller_wallets.select("seller_id", "pending_balance", "available_balance")
    report = per_seller.join(wallets, "seller_id", "left").select(
        "seller_id", "released_holds", "released_amount",
        (F.col("pending_balance") - F.col("released_amount")).cast("decimal(23,2)").alias("pending_balance"),
        (F.col("available_balance") + F.col("released_amount")).cast("decimal(23,2)").alias("available_balance"),
    )
    released = due.select("order_id", F.lit(True).alias("released"), F.lit(as_of).alias("released_at"))
    upd = report.select("seller_id", F.col("released_amount").alias("moved"))
    new_wallets = (
        t.seller_wallets.join(upd, "seller_id", "left")
        .withColumn("pending_balance", (F.col("pending_balance") - F.coalesce("moved", F.lit(0))).cast(MONEY))
        .withColumn("available_balance", (F.col("available_balance") + F.coalesce("moved", F.lit(0))).cast(MONEY))
        .select(*t.seller_wallets.columns)
    )
    return Result("report", report=report, released=released, seller_wallets=new_wallets)


RELEASE_EARNINGS_SQL = """
WITH holds AS (
  SELECT o.seller_id, o.seller_earning AS amount, c.payment_verified_at + INTERVAL 192 HOUR AS available_at
  FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id
  WHERE c.payment_status = 'paid' AND c.payment_verified_at IS NOT NULL
), due AS (
  SELECT seller_id, count(*)::BIGINT AS released_holds, sum(amount)::DECIMAL(22,2) AS released_amount FROM holds
  WHERE available_at > TIMESTAMPTZ '2026-11-30 01:00:00+00' AND available_at <= TIMESTAMPTZ '2026-12-01 01:00:00+00'
  GROUP BY seller_id
)
SELECT d.seller_id, d.released_holds, d.released_amount,
       (w.pending_balance - d.released_amount)::DECIMAL(23,2) AS pending_balance,
       (w.available_balance + d.released_amount)::DECIMAL(23,2) AS available_balance
FROM due d LEFT JOIN seller_wallets w ON w.seller_id = d.seller_id
"""


# --- reference SQL for carts, confirmations and escrow ---------------------------------------------

def _derived_id_sql(kind: str, *cols: str) -> str:
    h = f"md5(concat_ws(chr(1), '{kind}', {', '.join(cols)}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), substr({h}, 17, 4), "
            f"substr({h}, 21, 12))")


def _price_carts_sql() -> str:
    from souk.operators import sql_snippets as S

    qty = ("CASE WHEN json_type(item, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
           "AND TRY_CAST(json_extract_string(item, '$.quantity') AS DECIMAL(38,10)) = "
           "floor(TRY_CAST(json_extract_string(item, '$.quantity') AS DECIMAL(38,10))) "
           "THEN TRY_CAST(json_extract_string(item, '$.quantity') AS DECIMAL(38,10)) "
           "WHEN json_type(item, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(item, '$.quantity'), '[0-9]+') "
           "THEN CAST(json_extract_string(item, '$.quantity') AS DECIMAL(38,10)) END")
    return "WITH " + S.calls_cte([CART_INIT_ROUTE]) + f""", carts AS (
  SELECT call_id, seq, actor_id AS user_id,
         CASE WHEN actor_id IS NULL THEN 'unauthenticated'
              WHEN j IS NULL OR coalesce(json_type(j, '$.items') <> 'ARRAY', true) OR json_array_length(j, '$.items') = 0
                THEN 'empty_cart' END AS header_reason, j
  FROM calls
), items AS (
  SELECT c.call_id, i AS pos, json_extract(c.j, '$.items[' || i || ']') AS item
  FROM carts c, range(json_array_length(c.j, '$.items')::BIGINT) t(i) WHERE c.header_reason IS NULL
), priced AS (
  SELECT it.call_id, it.pos,
         CASE WHEN coalesce(json_type(item, '$.product_id') NOT IN ('NULL'), false)
                   AND NOT (json_type(item, '$.product_id') = 'VARCHAR' AND json_extract_string(item, '$.product_id') = '')
              THEN json_extract_string(item, '$.product_id') END AS product_id,
         {qty} AS qty
  FROM items it
), assessed AS (
  SELECT q.*, p.id IS NOT NULL AS known, p.status, p.stock_quantity, p.price,
         coalesce(s.commission_rate, 15.00) AS rate,
         CASE WHEN q.product_id IS NULL OR coalesce(q.qty <= 0, true) THEN 'invalid_item'
              WHEN p.id IS NULL OR s.id IS NULL THEN 'product_not_found'
              WHEN coalesce(p.status <> 'approved', true) THEN 'product_unavailable'
              WHEN coalesce(p.stock_quantity, 0) < q.qty THEN 'insufficient_stock' END AS reason
  FROM priced q LEFT JOIN products p ON p.id = q.product_id LEFT JOIN sellers s ON s.id = p.seller_id
), per_cart AS (
  SELECT call_id, arg_min(reason, pos) FILTER (WHERE reason IS NOT NULL) AS item_reason,
         sum(price * qty::INTEGER) AS cart_total, count(*) AS n
  FROM assessed GROUP BY call_id
)
SELECT c.call_id, c.seq, c.user_id, coalesce(c.header_reason, p.item_reason, 'accepted') AS outcome,
       CASE WHEN coalesce(c.header_reason, p.item_reason) IS NULL THEN {_derived_id_sql('checkout', 'c.call_id')} END
         AS checkout_id,
       CASE WHEN coalesce(c.header_reason, p.item_reason) IS NULL THEN p.cart_total::DECIMAL(12,2) END AS total_amount,
       CASE WHEN coalesce(c.header_reason, p.item_reason) IS NULL THEN p.n::INTEGER END AS n_lines
FROM carts c LEFT JOIN per_cart p USING (call_id)
"""


CART_INIT_ROUTE = K.CART_INIT
PRICE_CARTS_SQL = _price_carts_sql()

ORDER_CONFIRMATIONS_SQL = _SETTLED_SQL + """
SELECT a.checkout_id, c.user_id, u.email, u.full_name,
       printf('Hello %s, thank you for your order. Payment for order %s is confirmed and the seller is preparing it.',
              coalesce(u.full_name, 'there'), a.checkout_id) AS message
FROM accepted a JOIN checkouts c ON c.id = a.checkout_id JOIN users u ON u.id = c.user_id
"""

ESCROW_RELEASE_SQL = """
WITH holds AS (
  SELECT o.id AS order_id, o.seller_id, o.seller_earning AS amount,
         c.payment_verified_at + INTERVAL 192 HOUR AS available_at
  FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id
  WHERE c.payment_status = 'paid' AND c.payment_verified_at IS NOT NULL
)
SELECT order_id, seller_id, amount, available_at,
       sum(amount) OVER (PARTITION BY seller_id ORDER BY available_at, order_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(22,2) AS released_to_date
FROM holds WHERE available_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""
