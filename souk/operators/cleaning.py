"""Make a snapshot loadable: set aside rows that break the schema, and all rows that depend on them.

References form a graph without cycles, so the tables are cleaned parents
first: when a table's turn comes, it is known which of its parents' rows stay,
and one pass over it settles every reason at once. Each table's verdict is
stored for its children. Faulty keys are looked for in the key columns alone and
stored first: there are few of them as a rule, so whole rows meet them in a
broadcast and are not shuffled. Relies on the first column being unique in every
table that has an id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.quality import FOREIGN_KEYS, UNIQUE_KEYS, row_key, row_rules
from souk.operators.result import Result
from souk.sources.schemas import SNAPSHOT_TABLES
from souk.sources.tables import Tables
from souk.streaming.runtime import stored

REFERENCES = [*FOREIGN_KEYS, ("blog_categories", "blog_id", "blog_posts"), ("blog_categories", "category_id", "categories")]
TABLES = [*SNAPSHOT_TABLES, "blog_categories"]
REASONS = ("rule", "duplicate", "missing_parent", "removed_parent")


def parents_first(tables: list[str]) -> list[str]:
    """The tables in an order in which every table comes after those it refers to."""
    order: list[str] = []
    while len(order) < len(tables):
        ready = [t for t in tables if t not in order
                 and all(parent in order for child, _, parent in REFERENCES if child == t)]
        if not ready:
            raise ValueError("references form a cycle")
        order += ready
    return order


def _flag_duplicates(df: DataFrame, table: str) -> tuple[DataFrame, Column]:
    """``df`` and whether a row shares a key with one whose first column is lower."""
    first, duplicate = df.columns[0], F.lit(False)
    for n, (_, _, columns, condition) in enumerate(k for k in UNIQUE_KEYS if k[0] == table):
        keyed = F.expr(condition or "true") & reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        # Only keys with several rows take part in the join.
        shared = df.where(keyed).groupBy(*columns).agg(F.min(first).alias(f"kept_{n}"), F.count("*").alias("rows"))
        shared = shared.where("rows > 1").select(*[F.col(c).alias(f"key_{n}_{c}") for c in columns], f"kept_{n}")
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"key_{n}_{c}") for c in columns])
        df = df.join(stored(shared, "shared-keys"), same, "left")
        duplicate = duplicate | (F.coalesce(keyed, F.lit(False)) & F.coalesce(F.col(first) > F.col(f"kept_{n}"), F.lit(False)))
    return df, duplicate


def _faulty_references(df: DataFrame, column: str, parent: DataFrame, n: int) -> DataFrame:
    """The values of ``column`` whose parent row is missing (``gone_n`` is false) or removed (true)."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(f"parent_{n}")).distinct()
    found = values.join(parent, F.col(f"parent_{n}") == F.col("id"), "left")
    faulty = found.where(F.col("id").isNull() | F.col("gone"))
    return stored(faulty.select(f"parent_{n}", F.coalesce("gone", F.lit(False)).alias(f"gone_{n}")).distinct(), "faulty-references")


def clean_snapshot(t: Tables) -> Result:
    """Split every table into rows to load and rows to quarantine, each of those with its first reason.

    Rules, shared keys and missing parents are judged on the whole snapshot;
    rows that refer to a removed row then go with it. Cleaning the result again
    removes nothing.
    """
    out, parents, removed = {}, {}, []
    for table in parents_first(TABLES):
        columns = t[table].columns
        rows, duplicate = _flag_duplicates(t[table], table)
        missing = gone = F.lit(False)
        for n, (_, column, parent) in enumerate(r for r in REFERENCES if r[0] == table):
            faulty = _faulty_references(t[table], column, parents[parent], n)
            rows = rows.join(faulty, F.col(column) == F.col(f"parent_{n}"), "left")
            missing = missing | F.coalesce(~F.col(f"gone_{n}"), F.lit(False))
            gone = gone | F.coalesce(f"gone_{n}", F.lit(False))
        rules = row_rules(table, t[table])
        broken = F.size(F.array_compact(F.array(*rules))) > 0 if rules else F.lit(False)
        reason = F.coalesce(*[F.when(test, name) for test, name in zip((broken, duplicate, missing, gone), REASONS)])
        judged = stored(rows.select(*columns, reason.alias("reason")), f"judged-{table}")
        if "id" in columns:
            parents[table] = judged.select("id", F.col("reason").isNotNull().alias("gone"))
        out[table] = judged.where("reason is null").select(columns)
        out[f"quarantined_{table}"] = judged.where("reason is not null")
        removed.append(out[f"quarantined_{table}"].select(
            F.lit(table).alias("table"), row_key(table, t[table]).alias("row_key"), "reason"))
    return Result("report", report=reduce(DataFrame.unionByName, removed), **out)
