"""Payment, settlement and escrow jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import bookkeeping, money_flow, sales
from souk.operators import payouts as P
from souk.operators import settlement as M
from souk.sources.tables import load_tables, table_path
from souk.streaming.calls import ingest_call_stream, landed_summary

_SETTLE = ["api_calls", "checkouts", "order_lines", "products", "sellers", "seller_wallets", "users"]


def ingest_api_calls(spark: SparkSession, path: str) -> DataFrame:
    """Land each route's command table and the quarantine in a run folder, and count what was landed."""
    load_tables(spark, path, ["api_calls"])
    # A stream takes a single file only by a pattern; this one also fits a folder of files.
    source = f"{table_path(path, 'api_calls')[:-1]}[t]"
    return landed_summary(spark, ingest_call_stream(spark, source, glob=None))


def screen_payments(spark: SparkSession, path: str) -> DataFrame:
    return M.screen_payments(load_tables(spark, path, ["api_calls"]).api_calls).drop("received_at")


def match_payments(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "checkouts", "order_lines"])
    return M.match_payments(t).drop("received_at")


def unsettled_payments(spark: SparkSession, path: str) -> DataFrame:
    return bookkeeping.unsettled_payments(load_tables(spark, path, ["api_calls", "checkouts", "order_lines"]))


def seller_statements(spark: SparkSession, path: str) -> DataFrame:
    return bookkeeping.seller_statements(
        load_tables(spark, path, ["checkouts", "order_lines", "withdrawal_requests"]))


def bought_together(spark: SparkSession, path: str) -> DataFrame:
    return bookkeeping.bought_together(load_tables(spark, path, ["checkouts", "order_lines"]))


def recommend_products(spark: SparkSession, path: str) -> DataFrame:
    return sales.recommend_products(load_tables(spark, path, ["checkouts", "order_lines", "products"]))


def audit_checkouts(spark: SparkSession, path: str) -> DataFrame:
    return sales.audit_checkouts(load_tables(spark, path, ["checkouts", "order_lines"]))


def buyer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return sales.buyer_cohorts(load_tables(spark, path, ["checkouts"]))


def category_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_sales(
        load_tables(spark, path, ["checkouts", "order_lines", "product_categories", "categories"]))


def settle_payments(spark: SparkSession, path: str) -> DataFrame:
    return M.settle_payments(load_tables(spark, path, _SETTLE), persist=False).report


def adjust_stock(spark: SparkSession, path: str) -> DataFrame:
    return M.settle_payments(load_tables(spark, path, _SETTLE), persist=False)["stock"]


def wallet_deltas(spark: SparkSession, path: str) -> DataFrame:
    return M.settle_payments(load_tables(spark, path, _SETTLE), persist=False)["wallet_deltas"]


def order_confirmations(spark: SparkSession, path: str) -> DataFrame:
    return M.settle_payments(load_tables(spark, path, _SETTLE), persist=False)["outbox"]


def hold_earnings(spark: SparkSession, path: str) -> DataFrame:
    return M.snapshot_holds(load_tables(spark, path, ["checkouts", "order_lines"]))


def ledger_entries(spark: SparkSession, path: str) -> DataFrame:
    return M.ledger_entries(load_tables(spark, path, ["checkouts", "order_lines", "withdrawal_requests"]))


def price_carts(spark: SparkSession, path: str) -> DataFrame:
    return M.price_carts(load_tables(spark, path, ["api_calls", "products", "sellers"])).report


def attach_payment_references(spark: SparkSession, path: str) -> DataFrame:
    return M.attach_payment_references(load_tables(spark, path, ["api_calls", "checkouts"])).report


def payable_checkouts(spark: SparkSession, path: str) -> DataFrame:
    return M.payable_checkouts(load_tables(spark, path, ["api_calls", "checkouts", "order_lines", "users"]))


def cancel_checkouts(spark: SparkSession, path: str) -> DataFrame:
    return M.cancel_checkouts(load_tables(spark, path, ["api_calls", "checkouts", "order_lines"])).report


def release_earnings(spark: SparkSession, path: str) -> DataFrame:
    return M.release_earnings(load_tables(spark, path, ["checkouts", "order_lines", "seller_wallets"])).report


def request_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "sellers", "seller_wallets", "withdrawal_requests"])
    return P.request_withdrawals(t).report


def decide_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "users", "withdrawal_requests", "sellers", "seller_wallets"])
    return P.decide_withdrawals(t).report


def apply_transfer_results(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "users", "withdrawal_requests", "sellers", "seller_wallets"])
    return P.apply_transfer_results(t).report


def reconcile_wallets(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["checkouts", "order_lines", "withdrawal_requests", "seller_wallets", "sellers"])
    return P.reconcile_wallets(t)


def withdrawal_cycle(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "sellers", "seller_wallets", "withdrawal_requests", "users"])
    return P.withdrawal_cycle(t).report


def daily_balances(spark: SparkSession, path: str) -> DataFrame:
    """Closing balances of every wallet on every day of the log."""
    t = load_tables(spark, path, ["api_calls", "users", "sellers", "seller_wallets", "withdrawal_requests", "checkouts",
                                  "order_lines"])
    return money_flow.daily_balances(t).report
