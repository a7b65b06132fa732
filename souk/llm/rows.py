"""Drop rows by id and text, where ids may be NULL or repeat, and sort out rows before a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import written


# Largest size of the bit set that stands for a table's keys: 8 MB, however many there are.
FILTER_BITS = 1 << 26
BITS_PER_KEY = 16


def may_be_in(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test that is false only for values that are surely not in column ``key`` of ``keys``.

    Texts whose digest it rules out need no shuffle to meet the table. With some hundred million keys the bits fill
    up and it lets most rows pass, which costs the shuffle but no row.
    """

    size = min(FILTER_BITS, 1 << max(10, (BITS_PER_KEY * keys.count()).bit_length()))

    def position(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(size))

    at = position(F.col(key))
    words = keys.select(F.floor(at / 64).alias("word"), F.expr("1L").alias("one"), (at % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    held = np.zeros(size // 64, "<i8")
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    # Kept as bytes in the plan, so that looking a bit up takes no Python worker.
    packed = F.lit(held.tobytes())

    def test(column: Column) -> Column:
        at = position(column)
        byte = F.conv(F.hex(F.substr(packed, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1

    return test


def drop_rows(docs: DataFrame, row_id: Column, digest: Column, decided: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decided`` rejects, and with one row of each id and text that it keeps.

    ``decided`` has columns ``id``, ``digest`` and ``kept``, a row for each row it decides on; ``row_id`` and
    ``digest`` give the same values for ``docs``. Rows that it doesn't mention stay. NULL ids equal each other.
    """
    pairs = decided.groupBy(F.col("id").alias("__id"), F.col("digest").alias("__digest")).agg(
        F.count("*").alias("__rows"), F.max("kept").alias("__kept"))
    pairs = written(pairs.where("__rows > 1 or not __kept"), "decided-rows")
    keyed = docs.select("*", row_id.cast("long").alias("__row_id"), digest.alias("__row_digest"))
    same = (F.col("__row_digest") == F.col("__digest")) & F.col("__row_id").eqNullSafe(F.col("__id"))
    maybe = may_be_in(pairs, "__digest")(F.col("__row_digest"))
    apart = keyed.withColumn("__maybe", maybe)
    alone = apart.where("not __maybe").select(docs.columns).union(
        apart.where("__maybe").join(pairs, same, "left_anti").select(docs.columns))
    repeated = pairs.where("__kept")
    if repeated.isEmpty():
        return alone
    first = apart.where("__maybe").join(repeated, same, "left_semi").dropDuplicates(["__row_id", "__row_digest"])
    return alone.union(first.select(docs.columns))
