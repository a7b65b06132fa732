"""Report jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import reports as R
from souk.sources.tables import load_tables, table_row_counts


def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Typed, validated scan of the snapshot tables and the call log; one row count per table."""
    return table_row_counts(load_tables(spark, path))


def admin_overview(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["users", "order_lines", "checkouts", "withdrawal_requests"])
    return R.admin_overview(t)


def active_categories(spark: SparkSession, path: str) -> DataFrame:
    return R.active_categories(load_tables(spark, path, ["categories"]))


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return R.user_profiles(load_tables(spark, path, ["users"]))


def customer_payments(spark: SparkSession, path: str) -> DataFrame:
    return R.customer_payments(load_tables(spark, path, ["checkouts"]))


def order_details(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["order_lines", "checkouts", "users", "products", "sellers"])
    return R.order_details(t)


def withdrawal_report(spark: SparkSession, path: str) -> DataFrame:
    return R.withdrawal_report(load_tables(spark, path, ["withdrawal_requests", "sellers"]))


def payout_report(spark: SparkSession, path: str) -> DataFrame:
    return R.payout_report(load_tables(spark, path, ["withdrawal_requests", "sellers"]))


def seller_directory(spark: SparkSession, path: str) -> DataFrame:
    return R.seller_directory(load_tables(spark, path, ["sellers", "users", "seller_wallets"]))


def admin_blogs(spark: SparkSession, path: str) -> DataFrame:
    return R.admin_blogs(load_tables(spark, path, ["blog_posts", "users"]))


def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["products", "order_lines", "withdrawal_requests", "users"])
    return R.recent_activity(t)
