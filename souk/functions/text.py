"""Text rules: white space, URL slugs and image asset ids.

Java's ``\\s`` misses the Unicode spaces that browsers and JavaScript treat
as white space, so the class is spelled out. Word characters are ASCII
``A-Za-z0-9_``: accented letters drop out of slugs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: tab, LF, VT, FF, CR, space, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space and the byte order mark.
WS = "\\t\\n\\x0B\\f\\r\\x20\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip white space (the full class above) at both ends."""
    return F.regexp_replace(_col(c), f"^[{WS}]+|[{WS}]+\\z", "")


def slug_plain(c) -> Column:
    """Lower-case, drop all but word characters, white space and '-', turn white-space runs into '-'."""
    kept = F.regexp_replace(F.lower(_col(c)), f"[^A-Za-z0-9_{WS}-]", "")
    return F.regexp_replace(kept, f"[{WS}]+", "-")


def slug_trimmed(c) -> Column:
    """Trim white space at both ends, then the plain slug."""
    return slug_plain(trim_ws(c))


def slug_strict(c) -> Column:
    """Trimmed slug with '-' runs collapsed and '-' stripped at both ends."""
    collapsed = F.regexp_replace(slug_trimmed(c), "-+", "-")
    return F.regexp_replace(collapsed, "^-|-\\z", "")


SLUG_STYLES = {"plain": slug_plain, "trimmed": slug_trimmed, "strict": slug_strict}


def url_asset_id(url) -> Column:
    """Asset id inside an image URL: all that follows the first '/upload/', without version folder and file extension.

    NULL when the URL has no such part.
    """
    path = F.regexp_extract(_col(url), r"(?s)/upload/(?:v[0-9]+/)?(.*?)(?:\.[^/.]+)?\z", 1)
    return F.when(_col(url).contains("/upload/"), path)


def image_asset_id(image) -> Column:
    """The image's public_id, else the id read from its URL."""
    img = _col(image)
    return F.coalesce(img.getField("public_id"), url_asset_id(img.getField("url")))
