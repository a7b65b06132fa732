"""Replay the whole call log against the snapshot, to the state at the log's end.

Calls take effect in the order they came. Writers still run as whole-table
jobs, one group after the other, and see each other's effects by seq: a cart
takes the price, approval and stock that its products had at that moment, a
payment finds its checkout unless it was cancelled before, and a withdrawal can
spend what escrow had released by then. Product uploads, posts and reviews name
rows that the log can't have changed before them, so they run as a group each.
After each group the changed tables are written to the run folder on shared
storage and read back, so lineage stays short and a lost executor recomputes at
most one group.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.keys import derived_id
from souk.operators import accounts as A
from souk.operators import blogs as BW
from souk.operators import categories as CW
from souk.operators import products as PW
from souk.operators import reviews as RV
from souk.operators import settlement as M
from souk.operators.content import no_links
from souk.operators.money_flow import run_money_flow, wallets_after
from souk.operators.product_history import as_of_call, product_changes, products_after
from souk.operators.result import Result
from souk.session import ensure_checkpoint_dir
from souk.sources import calls as K
from souk.sources.schemas import ALL_TABLES
from souk.sources.tables import Tables, load_tables
from souk.streaming.runtime import run_folder


def _materialize(spark: SparkSession, folder: str, stage: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = {}
    for name, df in frames.items():
        target = os.path.join(folder, stage, name)
        df.write.mode("overwrite").parquet(target)
        out[name] = spark.read.parquet(target)
    return out


def trade_in_order(t: Tables, log: DataFrame, changes: DataFrame) -> Result:
    """Carts, payments and cancellations in seq order, each against the products and checkouts of its moment.

    Per checkout, whichever comes first of a valid cancellation and a payment
    that passes every check decides. Sales lower the stock that later carts
    find, and a cart's checkout may be paid later in the log, so carts and
    payments are settled in turns until no further payment is accepted. Each
    turn reaches at least one call further along such a chain; usually the
    first turn only confirms what the stored checkouts gave. The turns read
    only the stored checkouts that some payment or cancellation names.
    """
    ensure_checkpoint_dir(log.sparkSession)
    payments = M.referenced_payments(log).checkpoint()
    named = payments.select("checkout_id").union(
        K.command_table(log, K.CHECKOUT_CANCEL).select("checkoutId")).distinct().checkpoint()
    stored = t.replace(
        checkouts=t.checkouts.join(named.withColumnRenamed("checkout_id", "id"), "id", "left_semi").checkpoint(),
        order_lines=t.order_lines.join(named, "checkout_id", "left_semi").select(t.order_lines.columns).checkpoint())
    orders, accepted = stored, None
    while True:
        matched = M.match_payments(orders, log, payments).where("outcome = 'accepted'")
        cancelled = M.cancel_checkouts(orders, log).report.where("outcome = 'cancelled'").select(
            "checkout_id", F.col("seq").alias("cancel_seq"))
        both = matched.join(cancelled, "checkout_id", "full_outer").checkpoint()
        first = F.coalesce(F.col("seq") < F.col("cancel_seq"), F.col("seq").isNotNull())
        before, accepted = accepted, both.where(first).drop("cancel_seq")
        if before is not None and accepted.select("call_id").exceptAll(before.select("call_id")).isEmpty() \
                and before.select("call_id").exceptAll(accepted.select("call_id")).isEmpty():
            break
        sold = orders.order_lines.join(accepted.select("checkout_id", "seq"), "checkout_id").select(
            "product_id", "seq", "quantity").checkpoint()
        # Checkouts and lines both come from the priced items, and these from items that each pass reads twice.
        carts = M.price_carts(t, log, as_of=lambda items, sold=sold: as_of_call(
            items.checkpoint(), changes, sold).checkpoint())
        new = {name: carts[name].checkpoint() for name in ("checkouts", "order_lines")}
        orders = stored.replace(**{name: stored[name].unionByName(rows) for name, rows in new.items()})
    gone = both.where(~first).select("checkout_id")
    orders = t.replace(**{name: t[name].unionByName(rows) for name, rows in new.items()})
    return Result("accepted", accepted=accepted, sold=sold,
                  checkouts=orders.checkouts.join(gone.withColumnRenamed("checkout_id", "id"), "id", "left_anti"),
                  order_lines=orders.order_lines.join(gone, "checkout_id", "left_anti").select(t.order_lines.columns))


def without_early_reviews(t: Tables, log: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """The log without new reviews sent before their purchase was paid; ``t`` is the state before settlement."""
    ensure_checkpoint_dir(log.sparkSession)
    pair = ["user_id", "product_id"]
    if accepted is None:
        accepted = M.match_payments(t, log).where("outcome = 'accepted'")
    paid = accepted.select("checkout_id", F.col("seq").alias("paid_seq"))
    buyers = t.checkouts.select(F.col("id").alias("checkout_id"), "user_id")
    first = t.order_lines.select("checkout_id", "product_id").join(paid, "checkout_id").join(
        buyers, "checkout_id").groupBy(*pair).agg(F.min("paid_seq").alias("paid_seq"))
    calls = K.distinct_calls(log, K.REVIEW_CREATE).select(
        "call_id", "seq", F.col("actor_id").alias("user_id"), J.text("v", "$.productId").alias("product_id"))
    early = calls.join(first, pair).where("seq < paid_seq").join(RV.paid_purchases(t), pair, "left_anti")
    return log.join(early.select("call_id").checkpoint(), "call_id", "left_anti")


def replay_call_log(spark: SparkSession, t: Tables, folder: str,
                    release_last_run: dt.datetime = M.RELEASE_LAST_RUN) -> dict[str, DataFrame]:
    """Apply every writer to the snapshot; returns the final tables (also written under ``folder``)."""
    # Every writer reads the log, some several times: copies are removed and bodies parsed once for all of them.
    # Sorted by route, a file lets readers skip the pages of other routes.
    calls = K.distinct_calls(t.api_calls).sortWithinPartitions("route")
    log = _materialize(spark, folder, "calls", {"api_calls": calls})["api_calls"]
    state = t

    def step(stage: str, frames: dict[str, DataFrame]):
        nonlocal state
        state = state.replace(**_materialize(spark, folder, stage, frames))

    users = A.import_users(state, log)
    step("accounts", {k: users[k] for k in ["users", "sellers", "seller_wallets"]})

    cycle = CW.category_cycle(state, log)
    step("categories", {"categories": cycle["categories"], "category_requests": cycle["category_requests"]})

    uploads = PW.ingest_products(state, log)
    step("products_uploaded", {"products": uploads["products"], "product_categories": uploads["product_categories"]})
    created = uploads.report.where("outcome = 'accepted'").select(
        derived_id("product", "call_id").alias("product_id"), F.col("seq").alias("created_seq"))
    changes = product_changes(state, log, created)
    step("product_links", {"product_categories": PW.category_link_edits(state, log)})

    published = BW.publish_blogs(state, log)
    links = published["blog_categories"].unionByName(no_links(spark))
    step("posts_published", {"blog_posts": published["blog_posts"], "blog_categories": links})
    edited = BW.edit_blogs(state, log, links=state.blog_categories)
    step("posts_edited", {"blog_posts": edited["blog_posts"], "blog_categories": edited["blog_categories"]})
    deleted = BW.delete_blogs(state, log, links=state.blog_categories)
    step("posts_deleted", {"blog_posts": deleted["blog_posts"], "blog_categories": deleted["blog_categories"],
                           "orphaned_images": deleted["orphaned_images"]})

    trade = trade_in_order(state, log, changes)
    step("orders", {"checkouts": trade["checkouts"], "order_lines": trade["order_lines"],
                    "products": products_after(state.products, changes, trade["sold"])})
    refs = M.attach_payment_references(state, log)
    step("payment_references", {"checkouts": refs["checkouts"]})
    unsettled = state
    holds = M.snapshot_holds(state).checkpoint()
    flow = run_money_flow(state, log, trade["accepted"], holds.where(F.col("available_at") > F.lit(release_last_run)))
    settled = M.settle_payments(state, log, persist=False, matched=trade["accepted"])
    withdrawals = flow["cycle"]
    step("money", {
        "checkouts": settled["checkouts"], "seller_wallets": wallets_after(state.seller_wallets, flow["moves"]),
        "holds": holds.unionByName(settled["holds"]), "outbox": settled["outbox"],
        "released_holds": flow["holds"].where("released_at is not null").select(
            "order_id", F.lit(True).alias("released"), "released_at"),
        "ledger": M.ledger_entries(t).unionByName(settled["ledger"]).unionByName(withdrawals["ledger"]),
        "withdrawal_requests": withdrawals["withdrawal_requests"], "seller_payouts": withdrawals["seller_payouts"],
    })

    new_reviews = RV.ingest_reviews(state, without_early_reviews(unsettled, log, trade["accepted"]))
    step("reviews_added", {"reviews": new_reviews["reviews"]})
    edits = RV.edit_reviews(state, log)
    step("reviews_edited", {"reviews": edits["reviews"]})
    removed = RV.delete_reviews(state, log)
    step("reviews_deleted", {"reviews": removed["reviews"]})

    return {name: state[name] for name in state.names() if name != "api_calls"}


def replay_call_log_job(spark: SparkSession, path: str) -> DataFrame:
    """Replay the log and report the row count of every table at the log's end."""
    t = load_tables(spark, path, ALL_TABLES)
    final = replay_call_log(spark, t, run_folder(spark, "replay"))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in sorted(final.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
