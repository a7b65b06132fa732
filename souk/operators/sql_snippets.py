"""DuckDB expressions used by the writers' reference SQL.

The reference SQL states each writer's result independently of the Spark
plan; these helpers spell the shared field rules once: a JSON body column
``j`` (NULL unless the body is a JSON object), given fields, numbers, the
white-space class and the slug styles.
"""

from __future__ import annotations

from souk.functions.text import WS

# The white-space class as regular-expression text (the same text Spark uses).
WS_RE = WS

NUMERIC_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def calls_cte(routes: list[str], name: str = "calls") -> str:
    """Distinct calls on the routes with ``j``: the body when it is a JSON object, else NULL."""
    listed = ", ".join(f"'{r}'" for r in routes)
    return f"""{name} AS (
  SELECT call_id, any_value(seq) AS seq, any_value(route) AS route, any_value(actor_id) AS actor_id,
         any_value(received_at) AS received_at,
         CASE WHEN json_valid(any_value(body)) AND json_type(any_value(body)::JSON) = 'OBJECT'
              THEN any_value(body) END AS j
  FROM api_calls WHERE route IN ({listed}) GROUP BY call_id
)"""


def text(field: str, j: str = "j") -> str:
    return f"json_extract_string({j}, '$.{field}')"


def jtype(field: str, j: str = "j") -> str:
    return f"json_type({j}, '$.{field}')"


def given(field: str, j: str = "j") -> str:
    t = jtype(field, j)
    return f"coalesce({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({t} = 'VARCHAR' AND {text(field, j)} = ''), false)"


def number(field: str, j: str = "j") -> str:
    t = jtype(field, j)
    return (f"CASE WHEN {t} IN {NUMERIC_TYPES} OR {t} = 'VARCHAR' "
            f"THEN TRY_CAST(trim({text(field, j)}) AS DECIMAL(38,10)) END")


def whole(field: str, j: str = "j") -> str:
    n = number(field, j)
    return f"CASE WHEN {n} = floor({n}) THEN {n} END"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS_RE}]+|[{WS_RE}]+$', '', 'g')"


def slug_plain(x: str) -> str:
    kept = f"regexp_replace(lower({x}), '[^A-Za-z0-9_{WS_RE}-]', '', 'g')"
    return f"regexp_replace({kept}, '[{WS_RE}]+', '-', 'g')"


def slug_trimmed(x: str) -> str:
    return slug_plain(trim_ws(x))


def slug_strict(x: str) -> str:
    return f"regexp_replace(regexp_replace({slug_trimmed(x)}, '-+', '-', 'g'), '^-|-$', '', 'g')"


def list_check_cte(source: str, text_col: str = "categories_text", name: str = "lists") -> str:
    """Per call of ``source``: list_size and matched for the category id list in ``text_col``."""
    return f"""{name}_arr AS (
  SELECT call_id, CASE WHEN json_valid({text_col}) AND json_type({text_col}::JSON) = 'ARRAY'
                       THEN {text_col} END AS arr
  FROM {source} WHERE {text_col} IS NOT NULL
), {name}_hit AS (
  SELECT call_id, count(DISTINCT cid) AS n FROM (
    SELECT call_id, unnest(CAST(arr::JSON AS VARCHAR[])) AS cid FROM {name}_arr WHERE arr IS NOT NULL)
  WHERE cid IN (SELECT id FROM categories) GROUP BY call_id
), {name} AS (
  SELECT a.call_id, json_array_length(a.arr::JSON)::INTEGER AS list_size,
         CASE WHEN a.arr IS NOT NULL THEN coalesce(h.n, 0) END::INTEGER AS matched,
         coalesce(json_array_length(a.arr::JSON) = coalesce(h.n, 0), false) AS valid
  FROM {name}_arr a LEFT JOIN {name}_hit h USING (call_id)
)"""
