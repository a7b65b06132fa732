"""Intermediate tables in the folder that driver and executors share, and rows handed back from Python tasks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from souk.session import ensure_checkpoint_dir

BATCH_ROWS = 2000
BATCH_BYTES = 8_000_000
# Texts are long: Spark's usual 10,000 rows at a time would take hundreds of megabytes in every Python worker.
TEXTS_PER_BATCH = 1000


def limit_batches(spark: SparkSession) -> None:
    """Let this session hand Python workers at most :data:`TEXTS_PER_BATCH` rows at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files under ``spark.checkpoint.dir``; nothing is there yet."""
    return os.path.join(ensure_checkpoint_dir(spark), "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the table read back.

    Later steps then read finished files: a lost executor costs no
    recomputation, and an expensive column is computed once however many
    steps use it.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from a stream of row tuples."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if len(pending) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield _batch(pending, schema)
            pending, size = [], 0
    if pending:
        yield _batch(pending, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Row tuples of a stream of record batches, made one by one so that long texts are not all held twice."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(v.as_py() for v in row)
