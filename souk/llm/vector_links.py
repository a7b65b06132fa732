"""Near-duplicate vectors by an epsilon grid order join.

Vectors link when they have the same label and a cosine of at least
``threshold``. Unit vectors that close lie within a fixed distance, epsilon, on
every direction. They are sorted by their grid cells, epsilon wide, on the
leading principal directions, and the sorted sequence is cut into blocks. Block
pairs whose bounding boxes lie further apart than epsilon are skipped; the rest
are joined recursively, halving both intervals and skipping halves in the same
way, until a small matrix product gives all cosines in double precision.

Principal directions come from at most :data:`SAMPLE_ROWS` vectors. They decide
only how much can be skipped, never which vectors link.

Equal vectors of a label are joined as one row that counts for all of them.
Vectors that are NULL, zero or hold NULL or non-finite components, and vectors
without a label, link with nothing and are their own component. Vectors of
different lengths don't link. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import Forest, connected_components
from souk.llm.scratch import arrow_batches, arrow_rows, written

SAMPLE_ROWS = 5000
DIRECTIONS = 6
BLOCK_ROWS = 2048
LEAF_ROWS = 256
# Rounding may not push a pair at the threshold over the limit for skipping.
SLACK = 1e-6
UNITS = "grp long, cells array<int>, id long, copies long, unit binary"
BLOCKS = "block long, grp long, low array<double>, high array<double>, ids binary, copies binary, units binary"
_UNITS_ARROW = pa.schema([("grp", pa.int64()), ("cells", pa.list_(pa.int32())), ("id", pa.int64()),
                          ("copies", pa.int64()), ("unit", pa.binary())])
_BLOCKS_ARROW = pa.schema([("block", pa.int64()), ("grp", pa.int64()), ("low", pa.list_(pa.float64())),
                           ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("copies", pa.binary()),
                           ("units", pa.binary())])
_FOUND_ARROW = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _unit(vector: list[float]) -> np.ndarray:
    values = np.array(vector, dtype=np.float64)
    values /= np.abs(values).max()  # keeps squares of very large and very small components in range
    return values / np.sqrt(values @ values)


def _directions(rows: list[list[float]]) -> dict[int, np.ndarray]:
    """Leading principal directions for each vector length in the sample."""
    by_size: dict[int, list[np.ndarray]] = {}
    for vector in rows:
        by_size.setdefault(len(vector), []).append(_unit(vector))
    found = {}
    for size, units in by_size.items():
        _, axes = np.linalg.eigh(np.cov(np.array(units).T, ddof=0).reshape(size, size))
        found[size] = axes[:, ::-1][:, :DIRECTIONS]
    return found


def _axes(axes: dict[int, np.ndarray], size: int) -> np.ndarray:
    return axes.get(size, np.eye(size)[:, :DIRECTIONS])


class _Side:
    """One block: ids, numbers of copies, unit vectors and their places on the leading directions."""

    def __init__(self, ids: bytes, copies: bytes, units: bytes, axes: dict[int, np.ndarray]):
        self.ids = np.frombuffer(ids, np.int64)
        self.copies = np.frombuffer(copies, np.int64)
        self.units = np.frombuffer(units, np.float64).reshape(len(self.ids), -1)
        self.places = self.units @ _axes(axes, self.units.shape[1])


def _far(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(gap @ gap) > reach * reach


def _join(left: _Side, right: _Side, threshold: float, reach: float) -> Iterator[tuple[int, int, int]]:
    """(id, links, root) of the vectors of two blocks, or of one with itself, that link."""
    own = left is right
    size = len(left.ids)
    links = np.zeros(size + (0 if own else len(right.ids)), np.int64)
    shift = 0 if own else size
    forest = Forest(len(links))
    waiting = [(0, size, 0, len(right.ids))]
    while waiting:
        a, b, c, d = waiting.pop()
        if (own and d <= a) or _far(left.places[a:b], right.places[c:d], reach):
            continue
        if max(b - a, d - c) > LEAF_ROWS:
            m = (a + b) // 2 if b - a >= d - c else b
            n = (c + d) // 2 if d - c > b - a else d
            waiting += [(x, y, u, v) for x, y in ((a, m), (m, b)) for u, v in ((c, n), (n, d)) if x < y and u < v]
            continue
        hits = left.units[a:b] @ right.units[c:d].T >= threshold
        if own:  # each pair once, and no vector with itself
            hits &= np.arange(a, b)[:, None] < np.arange(c, d)
        i, j = np.nonzero(hits)
        np.add.at(links, a + i, right.copies[c + j])
        np.add.at(links, shift + c + j, left.copies[a + i])
        forest.join(a + i, shift + c + j)
    ids = left.ids if own else np.concatenate([left.ids, right.ids])
    rows = np.flatnonzero(links)
    yield from zip(ids[rows].tolist(), links[rows].tolist(), ids[forest.roots(rows)].tolist())


def _block(number: int, group: int, rows: list[tuple], axes: dict[int, np.ndarray]) -> tuple:
    ids, copies = (np.array(c, np.int64).tobytes() for c in zip(*((r[2], r[3]) for r in rows)))
    side = _Side(ids, copies, b"".join(r[4] for r in rows), axes)
    return (number, group, side.places.min(axis=0).tolist(), side.places.max(axis=0).tolist(), ids, copies,
            side.units.tobytes())


def link_vectors(vectors: DataFrame, threshold: float = 0.93, *, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``n_links`` and ``component`` (smallest id reachable over links) of every row."""
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.col(label_col).alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = written(rows.where(usable).groupBy("label", "v").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    axes = _directions([r.v for r in distinct.select("v").limit(SAMPLE_ROWS).collect()])

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for group, vector, row_id, copies in arrow_rows(batches):
                unit = _unit(vector)
                cells = np.floor(unit @ _axes(axes, len(unit)) / reach).astype(int).tolist()
                yield group, cells, row_id, copies, unit.tobytes()

        return arrow_batches(made(), _UNITS_ARROW)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        def made() -> Iterator[tuple]:
            number, held = TaskContext.get().partitionId() << 32, []
            for row in arrow_rows(batches):
                if held and (held[0][0] != row[0] or len(held) == BLOCK_ROWS):
                    yield _block(number, held[0][0], held, axes)
                    number, held = number + 1, []
                held.append(row)
            if held:
                yield _block(number, held[0][0], held, axes)

        return arrow_batches(made(), _BLOCKS_ARROW)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for same, *parts in arrow_rows(batches):
                left = _Side(*parts[:3], axes)
                yield from _join(left, left if same else _Side(*parts[3:], axes), threshold, reach)

        return arrow_batches(found(), _FOUND_ARROW)

    grouped = distinct.select(F.xxhash64("label", F.size("v")).alias("grp"), "v", "id", "copies")
    sequence = grouped.mapInArrow(units, UNITS).repartitionByRange("grp", "cells", "id").sortWithinPartitions(
        "grp", "cells", "id")
    stored = written(sequence.mapInArrow(blocks, BLOCKS), "vector-blocks")
    heads = stored.select("block", "grp", "low", "high")
    other = heads.toDF("other", "grp", "other_low", "other_high")
    gap = F.aggregate(
        F.arrays_zip("low", "high", "other_low", "other_high"), F.lit(0.0),
        lambda total, s: total + F.pow(F.greatest(F.lit(0.0), s["low"] - s["other_high"], s["other_low"] - s["high"]), 2))
    pairs = heads.join(other, "grp").where((F.col("block") <= F.col("other")) & (gap <= reach * reach)).select(
        "block", "other")
    sides = [stored.select(F.col("block").alias(key), *[F.col(c).alias(f"{key}_{c}") for c in ("ids", "copies", "units")])
             for key in ("block", "other")]
    work = pairs.join(sides[0], "block").join(sides[1], "other").select(
        (F.col("block") == F.col("other")).alias("same"), *sides[0].columns[1:], *sides[1].columns[1:])
    found = written(work.mapInArrow(joined, "id long, links long, root long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed(
        "node", "id")
    named = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    linked = rows.where(usable).join(named, ["label", "v"]).select("id", "n_links", "component")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.union(alone)
