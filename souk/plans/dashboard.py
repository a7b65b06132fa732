"""Dashboards: the admin report job and per-seller documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import catalog as C
from souk.operators import categories as CW
from souk.operators import reports as R
from souk.operators.catalog import empty_array
from souk.sources.sinks import export_json
from souk.sources.tables import Tables, load_tables
from souk.streaming.runtime import run_folder

ADMIN_TABLES = [
    "users", "sellers", "categories", "products", "product_categories", "blog_posts", "checkouts",
    "order_lines", "withdrawal_requests", "api_calls", "seller_wallets",
]


def admin_dashboard_parts(t: Tables) -> dict[str, DataFrame]:
    """The eleven parts of the admin dashboard, each its own lazy plan over the same tables."""
    return {
        "overview": R.admin_overview(t),
        "admin_products": C.admin_products(t),
        "pending_products": C.pending_products(t),
        "pending_category_requests": CW.pending_category_requests(t),
        "order_details": R.order_details(t),
        "customer_payments": R.customer_payments(t),
        "withdrawal_report": R.withdrawal_report(t),
        "payout_report": R.payout_report(t),
        "seller_directory": R.seller_directory(t),
        "admin_blogs": R.admin_blogs(t),
        "recent_activity": R.recent_activity(t),
    }


def export_parts(spark: SparkSession, parts: dict[str, DataFrame], out: str, threads: int = 4) -> dict[str, int]:
    """Write each part as JSON, several at once, counting its rows while it is written.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run small parts side by side. ``observe`` counts rows as
    part of the write, so no second pass over the exports is needed.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    def write(item):
        name, part = item
        seen = Observation(f"rows_{name}")
        export_json(part.observe(seen, F.count(F.lit(1)).alias("rows")), os.path.join(out, name))
        return name, int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(pool.map(write, parts.items()))


def admin_dashboard(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Export every part as JSON (nulls and empty arrays kept) and report each part's row count.

    All parts read the same table files; parts are never collected into one row.
    """
    t = load_tables(spark, path, ADMIN_TABLES)
    out = out or run_folder(spark, "admin-dashboard")
    parts = admin_dashboard_parts(t)
    counts = export_parts(spark, parts, out)
    return spark.createDataFrame([(name, counts[name]) for name in parts], "part string, rows bigint")



def seller_dashboard(t: Tables, sellers: DataFrame | None = None) -> DataFrame:
    """One document per seller: store, products with categories, posts, lines, postings, wallet, withdrawals.

    Every part is aggregated per seller on its own (a grouped collect that
    combines partially per task) and left-joined to the sellers, so one
    query builds every seller's document. Arrays are newest first; empty
    parts are [] and a missing wallet is NULL.
    """
    from souk.operators.settlement import ledger_entries

    stores = t.sellers
    if sellers is not None:
        stores = stores.join(sellers.select(F.col("seller_id").alias("id")), "id", "left_semi")
    base = stores.select(
        F.col("id").alias("seller_id"), "user_id",
        F.struct("id", "store_name", "store_description", "is_verified", "commission_rate").alias("seller"),
    )

    def newest(arr):  # rows without a time come first
        return F.array_sort(arr, lambda a, b: F.when(a["created_at"].isNull() & b["created_at"].isNotNull(), -1)
                            .when(a["created_at"].isNotNull() & b["created_at"].isNull(), 1)
                            .when(a["created_at"] > b["created_at"], -1)
                            .when(a["created_at"] < b["created_at"], 1)
                            .when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0))

    products = C.with_categories(t, t.products)
    prod = products.groupBy("seller_id").agg(newest(F.collect_list(F.struct(*products.columns))).alias("products"))
    blogs = t.blog_posts.groupBy(F.col("author_id").alias("user_id")).agg(
        newest(F.collect_list(F.struct(*t.blog_posts.columns))).alias("blogs"))
    names = t.products.select(F.col("id").alias("product_id"),
                              F.struct("name", F.col("featured_image").alias("image")).alias("product"))
    lines = t.order_lines.join(names, "product_id", "left").groupBy("seller_id").agg(
        newest(F.collect_list(F.struct("id", "product_id", "quantity", "unit_price", "subtotal",
                                       "seller_earning", "created_at", "product"))).alias("orders"))
    ledger = ledger_entries(t).withColumn("id", F.concat_ws(":", "source_type", "source_id"))
    pays = ledger.groupBy("seller_id").agg(
        newest(F.collect_list(F.struct("id", "amount", "entry_type", "source_type", "beneficiary_type",
                                       "created_at"))).alias("payments"))
    wallet = t.seller_wallets.select("seller_id", F.struct(*t.seller_wallets.columns).alias("wallet"))
    wds = t.withdrawal_requests.groupBy("seller_id").agg(
        newest(F.collect_list(F.struct(*t.withdrawal_requests.columns))).alias("withdrawals"))
    doc = (
        base.join(prod, "seller_id", "left").join(blogs, "user_id", "left").join(lines, "seller_id", "left")
        .join(pays, "seller_id", "left").join(wallet, "seller_id", "left").join(wds, "seller_id", "left")
    )
    schema = {f.name: f.dataType.simpleString() for f in doc.schema.fields}
    return doc.select(
        "seller_id", "seller",
        *[F.coalesce(c, empty_array(schema[c])).alias(c) for c in ["products", "blogs", "orders", "payments"]],
        "wallet", F.coalesce("withdrawals", empty_array(schema["withdrawals"])).alias("withdrawals"),
    )


def seller_dashboard_parts(t: Tables) -> dict[str, DataFrame]:
    """The seller dashboard as flat tables keyed by seller_id, one row per element.

    Same content as ``seller_dashboard`` without nesting: a store with a very
    large history stays spread over many rows and tasks instead of one row.
    """
    from souk.operators.settlement import ledger_entries

    names = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                              F.col("featured_image").alias("product_image"))
    return {
        "seller": t.sellers.select(F.col("id").alias("seller_id"), "store_name", "store_description",
                                   "is_verified", "commission_rate"),
        "products": C.with_categories(t, t.products),
        "blogs": t.sellers.select(F.col("id").alias("seller_id"), F.col("user_id").alias("author_id")).join(
            t.blog_posts, "author_id"),
        "orders": t.order_lines.join(names, "product_id", "left").select(
            "seller_id", "id", "product_id", "quantity", "unit_price", "subtotal", "seller_earning", "created_at",
            "product_name", "product_image"),
        "payments": ledger_entries(t).select("seller_id", "source_id", "amount", "entry_type", "source_type",
                                             "beneficiary_type", "created_at"),
        "wallet": t.seller_wallets,
        "withdrawals": t.withdrawal_requests,
    }


SELLER_DASHBOARD_TABLES = [
    "sellers", "products", "product_categories", "categories", "blog_posts", "order_lines", "checkouts",
    "withdrawal_requests", "seller_wallets",
]


def seller_dashboard_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Export every part of all sellers' dashboards as flat JSON rows and report each part's row count."""
    parts = seller_dashboard_parts(load_tables(spark, path, SELLER_DASHBOARD_TABLES))
    counts = export_parts(spark, parts, out or run_folder(spark, "seller-dashboard"))
    return spark.createDataFrame([(name, counts[name]) for name in parts], "part string, rows bigint")


def _admin_dashboard_sql() -> str:
    parts = {
        "overview": R.ADMIN_OVERVIEW_SQL, "admin_products": C.ADMIN_PRODUCTS_SQL,
        "pending_products": C.PENDING_PRODUCTS_SQL, "pending_category_requests": CW.PENDING_CATEGORY_REQUESTS_SQL,
        "order_details": R.ORDER_DETAILS_SQL, "customer_payments": R.CUSTOMER_PAYMENTS_SQL,
        "withdrawal_report": R.WITHDRAWAL_REPORT_SQL, "payout_report": R.PAYOUT_REPORT_SQL,
        "seller_directory": R.SELLER_DIRECTORY_SQL, "admin_blogs": R.ADMIN_BLOGS_SQL,
        "recent_activity": R.RECENT_ACTIVITY_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS part, (SELECT count(*) FROM ({sql.strip()}))::BIGINT AS rows" for name, sql in parts.items()
    )


ADMIN_DASHBOARD_SQL = _admin_dashboard_sql()
