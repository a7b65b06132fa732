"""Blog content jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import blogs as BW
from souk.operators import categories as CW
from souk.operators import content as B
from souk.sources.tables import load_tables


def blog_feed(spark: SparkSession, path: str) -> DataFrame:
    return B.blog_feed(load_tables(spark, path, ["blog_posts", "users"]))


def latest_blogs(spark: SparkSession, path: str) -> DataFrame:
    return B.latest_blogs(load_tables(spark, path, ["blog_posts", "users"]))


def search_blogs(spark: SparkSession, path: str) -> DataFrame:
    return B.search_blogs(load_tables(spark, path, ["blog_posts", "users"]))


def search_page_counts(spark: SparkSession, path: str) -> DataFrame:
    return B.search_page_counts(load_tables(spark, path, ["blog_posts", "users"]))


def blog_documents(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["blog_posts", "users", "blog_categories", "categories"])
    return B.blog_documents(t, t.blog_categories)


def blogs_in_category(spark: SparkSession, path: str) -> DataFrame:
    """First page of every category's published posts."""
    t = load_tables(spark, path, ["blog_posts", "users", "blog_categories", "categories"])
    return B.blogs_in_category(t, t.blog_categories, slug=None)


def publish_blogs(spark: SparkSession, path: str) -> DataFrame:
    return BW.publish_blogs(load_tables(spark, path, ["api_calls", "users", "blog_posts", "categories"])).report


def edit_blogs(spark: SparkSession, path: str) -> DataFrame:
    return BW.edit_blogs(load_tables(spark, path, ["api_calls", "users", "blog_posts", "categories"])).report


def delete_blogs(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "blog_posts", "products"])
    return BW.delete_blogs(t).report


def orphaned_images(spark: SparkSession, path: str) -> DataFrame:
    return BW.orphaned_images(load_tables(spark, path, ["api_calls", "blog_posts", "products"]))


def create_categories(spark: SparkSession, path: str) -> DataFrame:
    return CW.create_categories(load_tables(spark, path, ["api_calls", "users", "categories"])).report


def request_categories(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "users", "sellers", "categories"])
    return CW.request_categories(t).report


def approve_category_requests(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "users", "sellers", "categories"])
    return CW.approve_category_requests(t).report


def reject_category_requests(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "users", "sellers", "categories"])
    return CW.reject_category_requests(t).report


def pending_category_requests(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path, ["api_calls", "users", "sellers", "categories"])
    return CW.pending_category_requests(t)


def deactivate_categories(spark: SparkSession, path: str) -> DataFrame:
    return CW.deactivate_categories(load_tables(spark, path, ["api_calls", "users", "categories"])).report


def category_cycle(spark: SparkSession, path: str) -> DataFrame:
    """The categories after all category calls of the log, applied in the order they came."""
    t = load_tables(spark, path, ["api_calls", "users", "sellers", "categories"])
    return CW.category_cycle(t).report
