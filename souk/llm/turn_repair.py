"""Repair damaged conversations with the cheapest list of edits.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turns at all. Turns follow the column ``turn``, NULLs
first; rows of the same turn are ordered by role and text. Each row's first
fault counts: ``blank`` (no visible text), ``duplicate`` (role and text seen
earlier in the conversation) or ``truncated`` (no closing ``.``, ``!`` or ``?``).

Edits and costs: Keep 0, Rerole to user or assistant 1, Delete 2, Insert an
empty user or assistant turn 5. Blank and duplicate rows must be deleted;
truncated rows that stay add 5. The edits' initials in order are the
conversation's ``audit``; of equally cheap audits the least in ASCII order wins.

The search goes depth first over (row, last role kept) with an explicit stack.
Lower bounds on the cost of the remaining rows and a table of the cheapest
prefix that reached each node cut off worse prefixes, so its time grows with the
number of turns. Texts stay out of the search: a conversation sends its rows'
codes to the task first and then its texts, one at a time, so a very long
conversation needs some bytes a turn there, not its text.

NULL roles and texts count as empty; an empty role can't be kept. NULL
``conv_id`` forms one conversation. Other columns are left out. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import arrow_batches, arrow_rows, written

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Last role kept: none yet, system, user or assistant; a conversation may end in the first and the last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
STATES, FINAL = 4, (NONE, ASSISTANT)
# The role that must follow, and the one other role that may.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

TURNS = "conv_id long, position long, edit string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
_NUMBERED = "conv_id long, turn long, role string, text string, position long"
_ARROW = {"long": pa.int64(), "string": pa.string()}


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _edits(role: int, fault: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that use up a row, in ASCII order."""
    yield DELETE, DELETE_COST, state
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == NEXT[state] or (role == SYSTEM and state == NONE):
            yield KEEP, extra, role
        if role != NEXT[state]:
            yield REROLE, REROLE_COST + extra, NEXT[state]


def _suffix_bounds(roles: bytes, faults: bytes) -> tuple[array, int]:
    """Lower bound on the cost from each row on, whatever was kept before, and the exact cost of all rows."""
    costs = [0 if state in FINAL else INSERT_COST * (2 if state == SYSTEM else 1) for state in range(STATES)]
    bounds = array("q", [0]) * (len(roles) + 1)
    for at in range(len(roles) - 1, -1, -1):
        costs = [min(cost + costs[after] for _, cost, after in _edits(roles[at], faults[at], state))
                 for state in range(STATES)]
        # An inserted turn may come first; two in a row can only pay from "system" on.
        for _ in range(2):
            costs = [min(costs[state], INSERT_COST + costs[NEXT[state]]) for state in range(STATES)]
        bounds[at] = min(costs)
    return bounds, costs[NONE]


def cheapest_edits(roles: bytes, faults: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of rows given by role (0 for others) and fault.

    Edits are tried in ASCII order and prefixes that can't keep to the exact
    cost are cut off, so the first complete audit is the answer.
    """
    rows = len(roles)
    bounds, total = _suffix_bounds(roles, faults)
    reached = array("q", [total + 1]) * (STATES * (rows + 1))
    audit: list[str] = []
    stack = [(0, NONE, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        node = STATES * at + state
        # An earlier prefix that was no dearer has tried all that could follow, and comes first in ASCII order.
        if cost >= reached[node]:
            continue
        reached[node] = cost
        del audit[max(depth - 1, 0):]
        audit.append(edit)
        if at == rows and state in FINAL and cost == total:
            break
        options = [(INSERT, INSERT_COST, NEXT[state], at)]
        if at < rows:
            options += [(e, c, after, at + 1) for e, c, after in _edits(roles[at], faults[at], state)]
        for e, c, after, then in sorted(options, reverse=True):
            if cost + c + bounds[then] <= total:
                stack.append((then, after, cost + c, depth + 1, e))
    return total, "".join(audit)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def numbered() -> Iterator[tuple]:
        for _, rows in itertools.groupby(arrow_rows(batches), key=lambda r: r[0]):
            for position, row in enumerate(rows):
                yield *row, position

    return arrow_batches(numbered(), _arrow_schema(_NUMBERED))


def _marked(turns: DataFrame) -> DataFrame:
    """All turns with their position in the conversation and first fault."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = written(rows.mapInArrow(_number, _NUMBERED).withColumn("digest", F.sha2("text", 256)), "numbered-turns")
    seen = rows.groupBy("conv_id", F.col("role").alias("seen_role"), F.col("digest").alias("seen_digest")).agg(
        F.min("position").alias("first"), F.count("*").alias("times")).where("times > 1")
    seen = written(seen.withColumnRenamed("conv_id", "seen_in"), "repeated-turns")
    same = (F.col("conv_id").eqNullSafe(F.col("seen_in")) & (F.col("role") == F.col("seen_role"))
            & (F.col("digest") == F.col("seen_digest")))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("position") > F.col("first"), DUPLICATE)
        .when(F.col("text").rlike(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.join(seen, same, "left").select("conv_id", "turn", "role", "text", "position", fault.alias("fault"))


def _in_two_passes(marked: DataFrame) -> DataFrame:
    """Each conversation's rows twice in order: first without, then with their texts."""
    without = F.struct(F.lit(0).alias("with_text"), "turn", F.left("role", F.lit(1)).alias("role"),
                       F.lit(None).cast("string").alias("text"), "fault")
    whole = F.struct(F.lit(1).alias("with_text"), "turn", "role", "text", "fault")
    rows = marked.select("conv_id", "position", F.inline(F.array(without, whole)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "position")
    return rows.select("conv_id", "with_text", "turn", "role", "text", "fault")


def _apply(audit: str, texts: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn of the repaired conversation."""
    state = NONE
    for edit in audit:
        _, _, _, role, text, _ = (None,) * 6 if edit == INSERT else next(texts)
        if edit == DELETE:
            continue
        state = INITIALS[role[0]] if edit == KEEP else NEXT[state]
        yield edit, role if edit == KEEP else NAMES[state], text or ""


def _conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(conv_id, counts, cost, audit, repaired turns) of each conversation; its turns must be used up before the next."""
    for conv_id, both in itertools.groupby(rows, key=lambda r: r[0]):
        roles, faults = bytearray(), bytearray()
        passes = itertools.groupby(both, key=lambda r: r[1])
        low = high = None
        distinct = illegal = 0
        for _, _, turn, role, _, fault in next(passes)[1]:
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
            roles.append(INITIALS.get(role, NONE))
            faults.append(fault)
            illegal += len(roles) > 1 and (roles[-2], roles[-1]) not in IN_ORDER
        gaps = high - low + 1 - distinct if distinct else 0
        cost, audit = cheapest_edits(bytes(roles), bytes(faults))
        counts = (gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal)
        yield conv_id, counts, cost, audit, _apply(audit, next(passes)[1])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``position``, ``edit``, ``role`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, position, *turn) for conv_id, _, _, _, repaired in _conversations(arrow_rows(batches))
                for position, turn in enumerate(repaired))
        return arrow_batches(rows, _arrow_schema(TURNS))

    return _in_two_passes(_marked(turns)).mapInArrow(run, TURNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, role pairs out of order, the repair's cost, audit and digest.

    The digest is the SHA-256 of the repaired ``role:text`` lines.
    """

    def reported(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, counts, cost, audit, repaired in _conversations(rows):
            digest = hashlib.sha256()
            for position, (_, role, text) in enumerate(repaired):
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield conv_id, *counts, cost, audit, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrow_batches(reported(arrow_rows(batches)), _arrow_schema(REPORT))

    return _in_two_passes(_marked(turns)).mapInArrow(run, REPORT)
