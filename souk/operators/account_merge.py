"""Merge accounts that share an email, so that emails become unique without losing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.text import trim_ws
from souk.operators.quality import FOREIGN_KEYS
from souk.operators.result import Result
from souk.operators.reviews import refreshed_ratings
from souk.session import ensure_checkpoint_dir
from souk.sources.tables import Tables

TABLES = ["users", "sellers", "checkouts", "blog_posts", "reviews", "categories", "products"]


def merge_accounts(t: Tables) -> Result:
    """Fold each person's accounts into one, and move what refers to the others.

    Emails match when equal ignoring case; blank ones never do. The account that
    owns a store is kept, else the oldest. People whose accounts own several
    stores are left as they are and listed in ``several_stores``. Where a merged
    person reviewed a product more than once, only the latest review stays.

    Besides the report, one row per account merged away, the result holds every
    table with a reference to users, and the new ratings of products that lost
    a review.
    """
    ensure_checkpoint_dir(t.users.sparkSession)
    stores = t.sellers.select(F.col("user_id").alias("id"), F.lit(True).alias("store")).distinct()
    accounts = t.users.where(trim_ws("email") != "").select("id", F.lower("email").alias("email"), "created_at").join(
        stores, "id", "left")
    order = F.struct(F.col("store").isNull().alias("no_store"), F.col("created_at").isNull().alias("no_time"),
                     "created_at", "id")
    people = accounts.groupBy("email").agg(
        F.count("*").alias("accounts"), F.count("store").alias("stores"), F.min(order)["id"].alias("kept_user_id"))
    several = accounts.where("store").join(people.where("stores > 1"), "email").select("email", F.col("id").alias("user_id"))
    # All tables below read this list, so it is computed once.
    members = accounts.join(people.where("accounts > 1 AND stores <= 1"), "email").select(
        F.col("id").alias("user_id"), "kept_user_id").checkpoint()
    merged = members.where("user_id <> kept_user_id")

    theirs = t.reviews.join(members, "user_id").select("id", "user_id", "kept_user_id", "product_id", "created_at")
    latest = theirs.groupBy("kept_user_id", "product_id").agg(F.max(F.struct("created_at", "id"))["id"].alias("latest"))
    judged = theirs.join(latest, ["kept_user_id", "product_id"]).withColumn("dropped", F.col("id") != F.col("latest"))
    dropped = judged.where("dropped").select("id", "product_id")

    def owned(name: str, column: str) -> DataFrame:
        return t[name].groupBy(F.col(column).alias("user_id")).agg(F.count("*").alias(name))

    reviews = judged.groupBy("user_id").agg(
        F.count_if(~F.col("dropped")).alias("reviews"), F.count_if("dropped").alias("reviews_dropped"))
    report = merged.join(owned("checkouts", "user_id"), "user_id", "left").join(
        owned("blog_posts", "author_id"), "user_id", "left").join(reviews, "user_id", "left").na.fill(0)

    tables = {name: t[name] for name in TABLES}
    tables["users"] = t.users.join(merged.select(F.col("user_id").alias("id")), "id", "left_anti")
    tables["reviews"] = t.reviews.join(dropped, "id", "left_anti").select(*t.reviews.columns)
    for name, column, parent in FOREIGN_KEYS:
        if parent == "users":
            tables[name] = _moved(tables[name], column, merged)
    touched = dropped.select(F.col("product_id").alias("id")).distinct()
    return Result("report", report=report, several_stores=several, ratings=refreshed_ratings(tables["reviews"], touched),
                  **tables)


def _moved(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with references to merged accounts pointing to the kept ones."""
    kept = merged.select(F.col("user_id").alias(column), "kept_user_id")
    return rows.join(kept, column, "left").withColumn(column, F.coalesce("kept_user_id", column)).select(*rows.columns)


MERGE_ACCOUNTS_SQL = """
WITH accounts AS (
  SELECT u.id, lower(u.email) AS email, u.created_at, u.id IN (SELECT user_id FROM sellers) AS store
  FROM users u WHERE regexp_matches(u.email, '\\S')
), members AS (
  SELECT id AS user_id, count(*) OVER person AS accounts, count(*) FILTER (store) OVER person AS stores,
         first_value(id) OVER (PARTITION BY email ORDER BY store DESC, created_at NULLS LAST, id) AS kept_user_id
  FROM accounts WINDOW person AS (PARTITION BY email)
), theirs AS (
  SELECT r.user_id, row_number() OVER (
           PARTITION BY m.kept_user_id, r.product_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS place
  FROM reviews r JOIN members m ON m.user_id = r.user_id AND m.accounts > 1 AND m.stores <= 1
)
SELECT m.user_id, m.kept_user_id, (SELECT count(*) FROM checkouts c WHERE c.user_id = m.user_id) AS checkouts,
       (SELECT count(*) FROM blog_posts b WHERE b.author_id = m.user_id) AS blog_posts,
       (SELECT count(*) FROM theirs r WHERE r.user_id = m.user_id AND place = 1) AS reviews,
       (SELECT count(*) FROM theirs r WHERE r.user_id = m.user_id AND place > 1) AS reviews_dropped
FROM members m WHERE m.accounts > 1 AND m.stores <= 1 AND m.user_id <> m.kept_user_id
"""
