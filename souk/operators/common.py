"""Building blocks shared by the call-log writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.sources.tables import Tables


def first_per_key(df: DataFrame, keys: list[str], eligible: Column, name: str = "first_seq") -> DataFrame:
    """Attach the lowest seq among eligible rows of each key (NULL when none).

    A grouped ``min`` combines partially in every task before its shuffle. The
    join back brings all rows of a key to one task unless Spark broadcasts the
    minima or splits the skewed side.
    """
    firsts = df.where(eligible).groupBy(*keys).agg(F.min("seq").alias(name))
    return df.join(firsts, keys, "left")


def actor_roles(t: Tables) -> DataFrame:
    """(actor_id, role) of every user."""
    return t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"))


def category_list_check(t: Tables, calls: DataFrame, text_col: str = "categories_text") -> DataFrame:
    """Per call: list_size, matched (distinct listed ids that are category ids) and valid.

    ``list_size`` and ``matched`` are NULL when the text is not a JSON array.
    Elements are exploded and semi-joined to the category ids, then counted
    back per call, so long lists never need a per-row loop.
    """
    parsed = calls.select("call_id", J.json_array_text(F.col(text_col)).alias("arr"))
    parsed = parsed.select("call_id", J.string_array("arr").alias("ids"))
    sizes = parsed.select("call_id", F.size("ids").alias("list_size"))
    cats = t.categories.select(F.col("id").alias("cid"))
    found = (
        parsed.select("call_id", F.explode("ids").alias("cid"))
        .join(cats, "cid", "left_semi")
        .distinct()
        .groupBy("call_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = sizes.join(found, "call_id", "left").select(
        "call_id",
        F.when(F.col("list_size") >= 0, F.col("list_size")).cast("int").alias("list_size"),
        F.when(F.col("list_size") >= 0, F.coalesce("n", F.lit(0))).cast("int").alias("matched"),
    )
    return out.withColumn("valid", F.coalesce(F.col("list_size") == F.col("matched"), F.lit(False)))
