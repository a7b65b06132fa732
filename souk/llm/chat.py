"""Format conversations as marked text with a loss mask.

A template names the roles that may follow each role and those whose text is
learned. A finite-state machine walks each conversation's turns, notes whether
their order is allowed, and emits text segments: an opening mark with the role,
the turn's text, and a closing mark. Only texts of learned roles carry the loss
flag.

Marks can't be confused with text: in texts and role names a backslash is put
between the characters of ``<|`` and ``|>`` (or added to those already there)
and taken out again on reading.

Turns follow the column ``turn``; rows of the same turn are all kept, ordered
by role and text. NULL roles and texts count as empty. Conversations in a wrong
order are formatted like others and marked ``in_order = false``. One
conversation streams through one task, a turn at a time.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import arrow_batches, arrow_rows

SEGMENTS = "conv_id long, position long, segment string, loss boolean, in_order boolean"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")
_SEGMENTS_ARROW = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("segment", pa.string()),
                             ("loss", pa.bool_()), ("in_order", pa.bool_())])
_DIGESTS_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                            ("in_order", pa.bool_())])
OPEN, ROLE_END, CLOSE = "<|", "|>\n", "<|end|>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` lists the roles allowed after each role; the empty role stands for the start."""

    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)


def escape(text: str) -> str:
    return re.sub(r"\|(\\*)>", r"|\\\1>", re.sub(r"<(\\*)\|", r"<\\\1|", text))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", re.sub(r"\|\\(\\*)>", r"|\1>", text))


def _segments(rows: Iterable[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, turns in itertools.groupby(rows, key=lambda r: r[0]):
        state, position, in_order = "", 0, True
        for _, role, text in turns:
            role = role or ""
            in_order = in_order and role in template.follows.get(state, ())
            state = role
            parts = ((OPEN + escape(role) + ROLE_END, False), (escape(text or ""), role in template.learned),
                     (CLOSE, False))
            for segment, loss in parts:
                yield conv_id, position, segment, loss, in_order
                position += 1


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation: ``conv_id``, ``position``, ``segment``, ``loss`` and ``in_order`` so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrow_batches(_segments(arrow_rows(batches), template), _SEGMENTS_ARROW)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        run, SEGMENTS)


def parse_turns(segments: Iterable[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in formatted text, however it is cut into segments."""
    held = ""
    for segment in segments:
        held += segment
        while (stop := held.find(CLOSE, len(OPEN))) >= 0 and (body := held.find(ROLE_END, len(OPEN))) >= 0:
            stop = held.find(CLOSE, body + len(ROLE_END))
            if stop < 0:
                break
            yield unescape(held[len(OPEN):body]), unescape(held[body + len(ROLE_END):stop])
            held = held[stop + len(CLOSE):]


def _digests(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in itertools.groupby(rows, key=lambda r: r[0]):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = learned_chars = chars = 0
        in_order = True

        def seen() -> Iterator[str]:
            nonlocal learned_chars, chars, in_order
            for _, segment, loss, ordered in parts:
                chars += len(segment)
                in_order = in_order and ordered
                if loss:
                    text = unescape(segment)
                    learned_chars += len(text)
                    learned.update(text.encode())
                yield segment

        for role, text in parse_turns(seen()):
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode())
        yield conv_id, n_turns, turns.hexdigest(), learned_chars, learned.hexdigest(), chars, in_order


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrow_batches(_digests(arrow_rows(batches)), _DIGESTS_ARROW)

    rows = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.select("conv_id", "segment", "loss", "in_order").mapInArrow(run, DIGESTS)
