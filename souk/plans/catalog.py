"""Catalog jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import catalog as C
from souk.operators import products as PW
from souk.operators import quality as Q
from souk.operators import reviews as RV
from souk.sources.tables import load_tables

_CATALOG = ["products", "sellers", "product_categories", "categories"]


def product_documents(spark: SparkSession, path: str) -> DataFrame:
    return C.product_documents(load_tables(spark, path, _CATALOG + ["reviews", "users"]))


def admin_products(spark: SparkSession, path: str) -> DataFrame:
    return C.admin_products(load_tables(spark, path, _CATALOG + ["users"]))


def pending_products(spark: SparkSession, path: str) -> DataFrame:
    return C.pending_products(load_tables(spark, path, _CATALOG))


def product_ratings(spark: SparkSession, path: str) -> DataFrame:
    return C.product_ratings(load_tables(spark, path, ["products", "reviews"]))


def storefront(spark: SparkSession, path: str) -> DataFrame:
    return C.storefront(load_tables(spark, path, _CATALOG))


def seller_products(spark: SparkSession, path: str) -> DataFrame:
    return C.seller_products(load_tables(spark, path, ["products", "sellers"]))


def category_rankings(spark: SparkSession, path: str) -> DataFrame:
    return C.category_rankings(load_tables(spark, path, ["categories", "product_categories", "products"]))


def products_in_categories(spark: SparkSession, path: str) -> DataFrame:
    return C.products_in_categories(load_tables(spark, path, _CATALOG))


def checkout_detail(spark: SparkSession, path: str) -> DataFrame:
    return C.checkout_detail(load_tables(spark, path, ["checkouts", "order_lines", "products"]))


def user_checkouts(spark: SparkSession, path: str) -> DataFrame:
    return C.user_checkouts(load_tables(spark, path, ["checkouts"]))


# --- catalog changes from the call log ---------------------------------------------------------

def validate_category_lists(spark: SparkSession, path: str) -> DataFrame:
    return PW.validate_category_lists(load_tables(spark, path, ["api_calls", "categories"]))


def assign_slugs(spark: SparkSession, path: str) -> DataFrame:
    return PW.assign_slugs(load_tables(spark, path, ["products", "blog_posts", "categories"]))


def ingest_products(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "sellers", "users", "products", "categories", "product_categories"])
    return PW.ingest_products(t).report


def moderate_products(spark: SparkSession, path: str) -> DataFrame:
    return PW.moderate_products(load_tables(spark, path, ["api_calls", "users", "products"])).report


def patch_products(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "products", "categories", "product_categories"])
    return PW.patch_products(t).report


def replace_category_links(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "products", "categories", "product_categories"])
    return PW.category_link_edits(t)


def verified_purchases(spark: SparkSession, path: str) -> DataFrame:
    return RV.verified_purchases(load_tables(spark, path, ["api_calls", "checkouts", "order_lines"]))


def ingest_reviews(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "reviews", "checkouts", "order_lines"])
    return RV.ingest_reviews(t).report


def edit_reviews(spark: SparkSession, path: str) -> DataFrame:
    return RV.edit_reviews(load_tables(spark, path, ["api_calls", "reviews"])).report


def delete_reviews(spark: SparkSession, path: str) -> DataFrame:
    return RV.delete_reviews(load_tables(spark, path, ["api_calls", "reviews"])).report


def rating_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every change of a review in the log, with its rating before and after."""
    t = load_tables(spark, path, ["api_calls", "reviews", "checkouts", "order_lines"])
    return RV.review_changes(t).drop("received_at")


def rating_changes_batch(spark: SparkSession, path: str) -> DataFrame:
    """Ratings of products touched by the log's review changes, computed as one batch."""
    t = load_tables(spark, path, ["api_calls", "reviews", "checkouts", "order_lines"])
    return RV.ratings_after_changes(t, RV.review_changes(t))


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["products", "product_categories", "reviews", "order_lines"])
    return Q.cascade_delete(t).report


def purchase_history(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["checkouts", "order_lines", "products", "sellers", "reviews"])
    return C.purchase_history(t)
