"""Derived ids and ordering rules.

New rows get ids derived from the input that made them (a call id and a
position), so a rerun produces the same rows instead of fresh random ids.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def derived_id(kind: str, *parts) -> Column:
    """A uuid-shaped id from an md5 of a kind tag and the given columns."""
    cols = [F.lit(kind)] + [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws("\u0001", *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def newest_first(ts: str = "created_at", key: str = "id") -> list[Column]:
    """Time descending with NULL first (as PostgreSQL orders DESC), ties by key ascending."""
    return [F.col(ts).desc_nulls_first(), F.col(key).asc()]


def oldest_first(ts: str = "created_at", key: str = "id") -> list[Column]:
    """Time ascending with NULL last, ties by key ascending."""
    return [F.col(ts).asc_nulls_last(), F.col(key).asc()]


def page_bounds(page, limit, default_limit: int) -> tuple[int, int | None]:
    """(offset, limit) for a page; a missing, zero or non-numeric value takes its default."""

    def _num(x, default):
        try:
            n = int(x)
        except (TypeError, ValueError):
            return default
        return n if n > 0 else default

    if limit is None and default_limit is None:
        return 0, None
    lim = _num(limit, default_limit)
    pg = _num(page, 1)
    return (pg - 1) * lim, lim


def ranked_page(df, order: list[Column], page=1, limit=100, default_limit: int = 100,
                partition: list[str] | None = None):
    """Rows on one page with a 1-based ``rank``, over the whole table or per partition.

    Over the whole table the page is a top-k (``orderBy().limit()`` plans as
    TakeOrderedAndProject: each task keeps its leading rows, so only k rows
    per task move), and only those survivors are ranked. Per partition the
    ``row_number`` filter plans as a WindowGroupLimit that trims each group
    before and after the shuffle. ``order`` must end in a unique key so pages
    are stable under ties.
    """
    offset, lim = page_bounds(page, limit, default_limit)
    if not partition and lim is None:
        return global_rank(df, order).where(F.col("rank") > offset)
    if not partition:
        top = df.orderBy(*order)
        if lim is not None:
            top = top.limit(offset + lim)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        return ranked.where(F.col("rank") > offset)
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    cond = F.col("rank") > offset
    if lim is not None:
        cond = cond & (F.col("rank") <= offset + lim)
    return ranked.where(cond)


def global_rank(df, order: list[Column]):
    """A 1-based ``rank`` over the whole table in ``order`` without gathering rows into one task.

    The table is range-sorted; each sorted partition numbers its own rows,
    and a prefix sum over the per-partition counts (one small row per
    partition) turns those into global positions.
    """
    sorted_df = df.orderBy(*order).withColumn("__part", F.spark_partition_id())
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    )
    counts = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
    )
    return local.join(offsets, "__part").withColumn(
        "rank", (F.col("__offset") + F.col("__local")).cast("int")
    ).drop("__part", "__local", "__offset")


def utc_wall_time(ts) -> Column:
    """An instant as UTC wall-clock time (timestamp_ntz), whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
