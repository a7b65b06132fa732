"""Reading request bodies that arrive as JSON text.

Bodies are parsed once into Spark's VARIANT type. Unlike ``from_json`` into
a fixed schema, a variant keeps the JSON type of each value, so rules such
as "a number or digit text", "missing versus null" and JavaScript-style
truthiness can be checked exactly, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "decimal(38,10)"
# Follows the body inside an array: the parser stops after one value, so text behind the body would go unseen.
_END = "end-of-body"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(c="body") -> Column:
    """Variant of the body text; NULL unless it is exactly one valid JSON value."""
    whole = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(f',"{_END}"]')))
    alone = F.try_variant_get(whole, "$[1]", "string") == _END
    return F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))


def node(v, path: str) -> Column:
    """The variant at a JSON path; NULL when the path is missing."""
    return F.try_variant_get(_col(v), path, "variant")


def jtype(v, path: str | None = None) -> Column:
    """JSON type name of a value: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID."""
    target = _col(v) if path is None else node(v, path)
    return F.schema_of_variant(target)


def is_object(v) -> Column:
    return F.coalesce(jtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v, path: str | None = None) -> Column:
    return F.coalesce(jtype(v, path).startswith("ARRAY"), F.lit(False))


def is_text(v, path: str) -> Column:
    return F.coalesce(jtype(v, path) == "STRING", F.lit(False))


def is_number(v, path: str) -> Column:
    t = jtype(v, path)
    return F.coalesce(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def text(v, path: str) -> Column:
    """A value as text: strings as they are, numbers and booleans as written; NULL when missing or null."""
    return F.try_variant_get(_col(v), path, "string")


def present(v, path: str) -> Column:
    """Present and not JSON null."""
    n = node(v, path)
    return n.isNotNull() & ~F.coalesce(F.is_variant_null(n), F.lit(False))


def given(v, path: str) -> Column:
    """Present, not null and not empty text."""
    return present(v, path) & ~(is_text(v, path) & (text(v, path) == ""))


def number(v, path: str) -> Column:
    """Numeric value of a JSON number or of numeric text; NULL otherwise."""
    from_number = F.when(is_number(v, path), F.try_variant_get(_col(v), path, NUMBER))
    from_text = F.when(is_text(v, path), text(v, path).try_cast(NUMBER))
    return F.coalesce(from_number, from_text)


def truthy(v, path: str) -> Column:
    """JavaScript truthiness: false for missing, null, false, 0 and empty text."""
    t = jtype(v, path)
    zero = is_number(v, path) & (F.try_variant_get(_col(v), path, NUMBER) == 0)
    falsy = (
        t.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & (text(v, path) == "false"))
        | (is_text(v, path) & (text(v, path) == ""))
        | F.coalesce(zero, F.lit(False))
    )
    return ~falsy


def is_whole(x: Column) -> Column:
    return x == F.floor(x)


def whole_number(v, path: str) -> Column:
    """Integral value of a number or numeric text; NULL when absent or not whole."""
    x = number(v, path)
    return F.when(is_whole(x), x)


def digits_or_whole_number(v, path: str) -> Column:
    """A JSON number with integral value, or text made only of ASCII digits; NULL otherwise."""
    n = F.when(is_number(v, path), F.try_variant_get(_col(v), path, NUMBER))
    from_number = F.when(is_whole(n), n)
    t = text(v, path)
    from_text = F.when(is_text(v, path) & t.rlike("^[0-9]+\\z"), t.try_cast(NUMBER))
    return F.coalesce(from_number, from_text)


def json_array_text(c) -> Column:
    """Parse JSON text holding an array; NULL when it is not an array."""
    v = parse_body(c)
    return F.when(is_array(v), v)


def string_array(v) -> Column:
    """Array elements as text (NULL elements stay NULL)."""
    return F.try_variant_get(_col(v), "$", "array<string>")
