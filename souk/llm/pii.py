"""Find and redact personal data in text.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for
IBANs) confirm them, and words near a span raise or lower its score. E-mail
addresses, IP addresses, card numbers and international phone numbers are
always kept once confirmed; IBANs, national phone numbers and social security
numbers are kept only when their score reaches :data:`KEEP_SCORE`.

NULL and empty texts have no spans. Offsets count code points, the end is
exclusive. Repeated rows each get their own, equal, result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "local_phone", "ssn")
KEEP_SCORE = 0.6
CONTEXT_CHARS = 40

SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the start of a run of digits: runs are taken whole, so later starts fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# First scores by kind, and the nearby words that raise them by 0.3.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.4, "ssn": 0.4}
_CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "whatsapp"),
    "iban": ("iban", "account", "bank", "transfer"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "whatsapp"),
    "ssn": ("ssn", "social security"),
}
_AGAINST = ("version", "order", "invoice", "isbn", "part no")


def luhn_ok(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = ord(ch) - 48
        if i % 2:
            d = d * 2 - 9 if d > 4 else d * 2
        total += d
    return total % 10 == 0


def iban_ok(text: str) -> bool:
    compact = text.replace(" ", "")
    moved = compact[4:] + compact[:4]
    return 15 <= len(compact) <= 34 and int("".join(str(int(ch, 36)) for ch in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(ch for ch in text if "0" <= ch <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Each match holds the first "@" after a run of local characters, so walking the "@" signs finds all in linear time.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn_ok(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()


def _extra_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IBAN.finditer(text):
        if iban_ok(m[0]):
            yield "iban", m.start(), m.end()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
    score = _SCORES[kind]
    if any(re.search(rf"\b{re.escape(word)}\b", near) for word in _CONTEXT[kind]):
        score += 0.3
    if any(word in near for word in _AGAINST):
        score -= 0.2
    return round(min(1.0, max(0.0, score)), 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) of one text, by start, then kind."""
    if not text:
        return []
    order = {kind: i for i, kind in enumerate(BASE_KINDS + EXTRA_KINDS)}
    found = [(k, a, b, _score(text, k, a, b)) for k, a, b in _base_spans(text)]
    base = sorted((a, b) for _, a, b, _ in found)
    for kind, start, end in _extra_spans(text):
        score = _score(text, kind, start, end)
        if score >= KEEP_SCORE and not any(a < end and start < b for a, b in base):
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def redact_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; overlapping spans become one."""
    spans = find_spans(text)
    if not spans:
        return text
    out, at, covered = [], 0, 0
    for kind, start, end, _ in spans:
        if start >= covered:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = covered = max(covered, end)
    return "".join(out) + text[at:]


@F.arrow_udf(SPAN_TYPE)
def _spans_of(texts: pa.Array) -> pa.Array:
    rows = ([dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py())] for t in texts)
    return pa.array(rows, type=_ARROW_SPANS)


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array((redact_text(t.as_py()) for t in texts), type=pa.string())


def pii_spans(text: Column | str) -> Column:
    """Array of spans found in a text column."""
    return _spans_of(text)


def redact(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all rows and other columns stay.

    ``length`` names a column that holds the text's number of characters and is brought up to date.
    """
    clean = docs.withColumn(text, _redacted(F.col(text)))
    return clean.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length else clean
