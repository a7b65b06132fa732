"""Keyed bulk changes to tables: appends with defaults, updates and deletes.

Parquet tables are not updated in place. A change produces a new
DataFrame, which a job writes to a fresh run folder, never over its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.keys import derived_id


def append_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None,
                id_from: list[str] | None = None, kind: str = "row") -> DataFrame:
    """Append ``rows`` to ``table``: absent columns take their default (else NULL), ids are derived.

    With ``id_from`` a missing ``id`` is derived from those columns, so a rerun
    yields the same ids.
    """
    defaults = defaults or {}
    cols = []
    for field in table.schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "id" and id_from:
            cols.append(derived_id(kind, *id_from).alias("id"))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return table.unionByName(rows.select(*cols))


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "id", seq: str = "seq",
                  delete_col: str | None = None) -> DataFrame:
    """Apply keyed changes: per key the change with the highest ``seq`` wins; NULL fields keep old values.

    ``changes`` carries the key, ``seq`` and any subset of the table's
    columns; when ``delete_col`` is true on the winning change the row goes.
    The latest change per key is a grouped ``max_by``, which combines
    partially before the shuffle.
    """
    fields = [c for c in changes.columns if c in table.columns and c != key]
    payload = [*fields] + ([delete_col] if delete_col else [])
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(seq)).alias("__c"))
    joined = table.join(latest, key, "left")
    if delete_col:
        joined = joined.where(~F.coalesce(F.col(f"__c.{delete_col}"), F.lit(False)))
    out = [
        F.coalesce(F.col(f"__c.{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)
