"""Account and audit jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import account_merge
from souk.operators import accounts as A
from souk.operators import cleaning
from souk.operators import quality as Q
from souk.operators.assets import ingest_images as ingest
from souk.sources.schemas import SNAPSHOT_TABLES
from souk.sources.sinks import write_tables
from souk.sources.tables import load_tables
from souk.streaming.runtime import run_folder


def import_users(spark: SparkSession, path: str) -> DataFrame:
    return A.import_users(load_tables(spark, path, ["api_calls", "users", "sellers", "seller_wallets"])).report


def resolve_sellers(spark: SparkSession, path: str) -> DataFrame:
    return A.resolve_sellers(load_tables(spark, path, ["api_calls", "sellers"]))


def screen_commands(spark: SparkSession, path: str) -> DataFrame:
    return A.screen_commands(load_tables(spark, path, ["api_calls", "users", "blog_posts"]))


def check_rows(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_rows(load_tables(spark, path, SNAPSHOT_TABLES))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_unique(load_tables(spark, path, SNAPSHOT_TABLES))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_foreign_keys(load_tables(spark, path, SNAPSHOT_TABLES))


def clean_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Write the clean tables and the quarantined rows to a run folder; list what was quarantined."""
    cleaned = cleaning.clean_snapshot(load_tables(spark, path, cleaning.TABLES))
    write_tables({name: cleaned[name] for name in cleaned if name != cleaned.main}, run_folder(spark, "clean"))
    return cleaned.report


def merge_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Write the tables with merged accounts, and the people to decide on by hand, to a run folder; list the merges."""
    merged = account_merge.merge_accounts(load_tables(spark, path, account_merge.TABLES))
    write_tables({name: merged[name] for name in merged if name != merged.main}, run_folder(spark, "merged-accounts"))
    return merged.report


def assign_payout_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Bank verification calls with the gateway's answers, and the bank details they give each store."""
    t = load_tables(spark, path, ["api_calls", "sellers", "users", "account_resolutions"])
    return A.assign_payout_accounts(t, t.account_resolutions).report


def bank_directory(spark: SparkSession, path: str) -> DataFrame:
    return A.bank_directory(spark.read.parquet(f"{path}/bank_lists.parquet"))


def ingest_images(spark: SparkSession, path: str) -> DataFrame:
    return ingest(spark.read.parquet(f"{path}/image_files.parquet"))
