"""Near-duplicate documents by SimHash, with vantage-point trees.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set. Documents link when their fingerprints differ in at most
``bits`` bits, and links connect groups.

Search partitions fingerprints by Hamming distance to vantage points, in three
steps that lose no pair:

1. A pair within ``bits`` bits is equal in at least one of ``bits + 1`` equal
   slices of the 64 bits. On a slice its distance is zero, so by the triangle
   bound both lie at the same distances from every vantage point of the slice:
   those distances name their shard.
2. A shard is split into rings by distance to a full-width vantage point. Rows
   within ``bits`` of further rings are copied there, so boundary-crossing
   pairs meet.
3. In a ring, a vantage-point tree prunes branches by triangle bounds.

Equal fingerprints are one row before any search, and a ring reports a spanning
forest of its links, never all pairs. NULL and empty texts have fingerprint
zero and link like any other. Repeated rows are copies of each other. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.components import Forest, connected_components
from souk.llm.rows import drop_rows
from souk.llm.scratch import written

SEED = 42
RING = 8
BLOCK = 1 << 18
_LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])
# Vantage points: multiples of the golden ratio's fraction, which spread evenly over all patterns.
_VANTAGE = [(i * 0x9E3779B97F4A7C15) % 2**64 for i in range(1, 13)]


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of one text as an unsigned integer; words are split at ASCII white space, A-Z lower-cased."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    stops = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, stops[:-1] + 1)
    last = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops[last:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, words: int) -> Column:
    """SimHash of a text column as a long holding the 64 bits."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(run, "long")(text)


def _shards(prints: DataFrame, bits: int) -> DataFrame:
    width = 64 // (bits + 1)
    value = F.col("fingerprint")
    slices = []
    for i in range(bits + 1):
        mask = ((1 << (width if i < bits else 64 - width * bits)) - 1) << (width * i)
        own = value.bitwiseAND(F.lit(_signed(mask)))
        distances = [F.bit_count(own.bitwiseXOR(F.lit(_signed(v & mask)))) for v in _VANTAGE]
        slices.append(F.xxhash64(F.lit(i), *distances))
    distance = F.bit_count(value.bitwiseXOR(F.lit(_signed(_VANTAGE[0]))))
    rings = F.sequence(F.floor(distance / RING), F.floor((distance + bits) / RING))
    cut = prints.select("id", "fingerprint", F.explode(F.array(*slices)).alias("slice"), rings.alias("rings"))
    ringed = cut.select("id", "fingerprint", "slice", F.explode("rings").alias("ring"))
    return ringed.select(F.xxhash64("slice", "ring").alias("shard"), "id", "fingerprint")


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _connect(prints: np.ndarray, rows: np.ndarray, others: np.ndarray, bits: int, forest: Forest) -> None:
    """Connect every row with the others within ``bits`` bits of it, by a vantage-point tree over the rows."""
    while len(rows) and len(others):
        if len(rows) * len(others) <= BLOCK or len(rows) == 1:
            i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[others][None]) <= bits)
            forest.join(rows[i], others[j])
            return
        vantage = rows[len(rows) // 2]
        near, far = (np.bitwise_count(prints[x] ^ prints[vantage]).astype(np.int64) for x in (rows, others))
        ball = others[far <= bits]
        forest.join(np.full(len(ball), vantage), ball)
        if len(np.unique(forest.roots(np.concatenate([rows, others])))) == 1:
            return
        middle = int(np.median(near))
        middle -= middle == near.max()
        inner = near <= middle
        if not inner.any():  # all rows lie equally far
            half = len(rows) // 2
            _connect(prints, rows[:half], others[np.abs(far - near[0]) <= bits], bits, forest)
            rows, others = rows[half:], others[np.abs(far - near[0]) <= bits]
            continue
        _connect(prints, rows[inner], others[far <= middle + bits], bits, forest)
        rows, others = rows[~inner], others[far > middle - bits]


def _shard_links(shards: np.ndarray, ids: np.ndarray, prints: np.ndarray, bits: int) -> list[np.ndarray]:
    """Spanning links inside each run of equal shard numbers."""
    forest = Forest(len(ids))
    edges = np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]])
    sizes = np.diff(edges)
    small = sizes <= 64
    for step in range(1, int(sizes[small].max(initial=1))):
        same = np.flatnonzero(shards[:-step] == shards[step:])
        hit = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= bits]
        forest.join(hit, hit + step)
    for start, size in zip(edges[:-1][~small], sizes[~small]):
        rows = np.arange(start, start + size)
        _connect(prints, rows, rows, bits, forest)
    rows, roots = forest.links()
    return [ids[rows], ids[roots]]


def _links(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links of whole shards; the rows of a shard that may go on wait for the next batch."""
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        shard, ids, prints = (c.to_numpy() for c in batch.columns)
        columns = [shard, ids, prints.view(np.uint64)]  # bits of a negative number would be counted on its absolute value
        waiting.append(columns)
        if waiting[0][0][0] != columns[0][-1]:
            held = [np.concatenate(c) for c in zip(*waiting)]
            stop = int(np.searchsorted(held[0], held[0][-1]))
            yield pa.record_batch(_shard_links(*(c[:stop] for c in held), bits), schema=_LINKS_ARROW)
            waiting = [[c[stop:] for c in held]]
    if waiting:
        yield pa.record_batch(_shard_links(*(np.concatenate(c) for c in zip(*waiting)), bits), schema=_LINKS_ARROW)


def _grouped(docs: DataFrame, words: int, bits: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``fingerprint`` and text ``digest`` of every row, with the ``first`` row of its group."""
    prints = written(docs.select(
        F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), words).alias("fingerprint"),
        _digest(text_col).alias("digest")), "fingerprints")
    # NULL ids come last, so they name a group only where it has no other.
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    # Links connect fingerprints, not ids: an id may repeat with another text.
    nodes = distinct.select(F.col("fingerprint").alias("id"), "fingerprint")
    shards = _shards(nodes, bits).repartition("shard").sortWithinPartitions("shard")
    links = shards.mapInArrow(lambda batches: _links(batches, bits), "a long, b long")
    linked = written(distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint"),
                     "linked-fingerprints")
    firsts = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    named = distinct.join(linked.join(firsts, "component").select("fingerprint", "group_first"), "fingerprint", "left")
    # Stored, so that Spark can split the rows of one very common fingerprint over tasks when they meet their group.
    named = written(named.select("fingerprint", F.coalesce("group_first", "first").alias("first")), "named-fingerprints")
    return prints.join(named, "fingerprint")


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component`` (smallest id reachable over links) of every row."""
    found = _grouped(docs, words, bits, id_col, text_col)
    return found.select("id", "fingerprint", F.col("first.id").alias("component"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, *, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: one with the smallest id."""
    found = _grouped(docs, words, bits, id_col, text_col)
    kept = F.expr("id <=> first.id and digest = first.digest").alias("kept")
    return drop_rows(docs, F.col(id_col), _digest(text_col), found.select("id", "digest", kept))
