"""Pack documents into training sequences of bounded length.

Documents are cut into pieces of at most ``capacity`` tokens. Shortest-pack-first
packing then works on the histogram of piece lengths alone: lengths are placed
longest first, each into the packs that hold least so far, and only the number
of packs of each pattern is kept. Where no pack has room, new packs take as many
pieces of that length as fit, so one common short length leaves little padding. Pieces take their place in the patterns by
their rank among the pieces of equal length.

The driver sees the histogram (at most ``capacity`` rows) and the patterns made
from it, never pieces. Ranks are counted in buckets of bounded size, so a length
that a third of all pieces share is ranked by many tasks. NULL and empty texts
hold only the end token. Repeated rows are packed like any other. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import arrow_batches
from souk.llm.tokens import encoder, read_spec

PIECES = "id long, start long, length long, doc_tokens long, ids binary"
BUCKET_ROWS = 500_000
_PIECES_ARROW = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                           ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` tokens.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` the number
    of the document's tokens before the piece.
    """
    spec = read_spec(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(spec), np.array([end_id], "<u4").tobytes()

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                texts = (text.as_py() for text in batch.column(1))
                for doc_id, ids in zip(batch.column(0), encode.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        part = ids[4 * start:4 * (start + capacity)]
                        yield doc_id.as_py(), start, len(part) // 4, total, part

        return arrow_batches(pieces(), _PIECES_ARROW)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def pack_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (number of packs, lengths in each) that hold every piece of a length histogram."""
    open_packs: dict[int, list[list]] = defaultdict(list)  # by free space: [packs, lengths]
    spaces = np.zeros(capacity + 1, dtype=bool)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = capacity - int(spaces[::-1].argmax()) if spaces.any() else 0
            if free >= length:
                packs, lengths = open_packs[free].pop()
                taken = min(left, packs)
                if taken < packs:
                    open_packs[free].append([packs - taken, lengths])
                spaces[free] = bool(open_packs[free])
            else:
                each = min(left, capacity // length)
                free, taken, lengths = capacity - (each - 1) * length, left // each, (length,) * (each - 1)
                left -= taken * (each - 1)
            open_packs[free - length].append([taken, (*lengths, length)])
            spaces[free - length] = True
            left -= taken
    return [(packs, lengths) for group in open_packs.values() for packs, lengths in group]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Runs of ranks by length: columns length, first rank, first sequence, pieces of this length a pack, offset."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for packs, lengths in patterns:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.append((length, ranks[length], sequence, each, offset))
            ranks[length] += packs * each
            offset += length * each
        sequence += packs
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences have no gaps and at most ``capacity`` tokens.

    ``pieces`` is read several times, so pass a stored table. Lengths must lie
    between 1 and ``capacity``.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    places = _places(pack_patterns(counts, capacity))
    keys = places[:, 0] << 44 | places[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        run = places[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
        pack_no, slot = np.divmod(rank - run[:, 1], np.maximum(run[:, 3], 1))
        return pa.StructArray.from_arrays([run[:, 2] + pack_no, run[:, 4] + slot * length], ["sequence_id", "offset"])

    buckets = 1 + max(counts.values(), default=0) // BUCKET_ROWS
    names = pieces.columns
    row = F.struct(*[F.col(c) for c in names]).alias("row")
    keyed = pieces.select(
        row, F.col(length_col).cast("long").alias("length"),
        F.pmod(F.xxhash64(*[F.col(c) for c in names]), F.lit(buckets)).alias("bucket"))
    sizes = keyed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(
        Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    ranked = keyed.withColumn("within", within).join(before, ["length", "bucket"])
    spot = F.arrow_udf(place, "struct<sequence_id:long,offset:long>")
    placed = ranked.select("row", spot("length", F.col("before") + F.col("within")).alias("spot"))
    kept = [F.col("row")[c].alias(c) for c in names if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "spot.sequence_id", "spot.offset")
