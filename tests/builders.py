"""Build small typed table bundles and call logs from Python rows for rule tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from souk.sources.schemas import ALL_TABLES, SCHEMAS
from souk.sources.tables import Tables

T0 = dt.datetime(2026, 12, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def _convert(value, dtype):
    name = dtype.simpleString()
    if value is None:
        return None
    if name.startswith("decimal") and not isinstance(value, Decimal):
        return Decimal(str(value))
    return value


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    tuples = [tuple(_convert(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def tables(spark, **rows) -> Tables:
    """A bundle with the given rows per table and every other table empty."""
    return Tables({name: frame(spark, name, rows.get(name, [])) for name in ALL_TABLES})


def call(seq: int, route: str, body, actor: str | None = None, call_id: str | None = None,
         signature: str | None = None, at: dt.datetime | None = None) -> dict:
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    received = at or (T0 + dt.timedelta(minutes=seq))
    return {"call_id": call_id or f"call-{seq}", "seq": seq, "received_at": received, "occurred_at": received,
            "actor_id": actor, "route": route, "body": text, "signature": signature}


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
