"""Store a corpus as token ids in Arrow files, and read it back.

Documents are written in ascending id order, one after another, as rows of
``length`` tokens: fixed-size-list columns ``tokens`` and ``mask`` (false only
on the padding that ends a shard). Rows are equally long and uncompressed, so
a memory-mapped file gives any sequence without a copy. Beside each shard's
token file stands a file with its documents' ids and numbers of tokens, and a
manifest lists the shards.

Every shard is one range of ids, sorted inside its task. A file is named after
its task attempt and only finished attempts reach the manifest, so retried or
duplicate attempts leave no trace in what is read. NULL and empty texts hold
only the end token. Rows with equal ids are all written, in no fixed order
among themselves. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.scratch import arrow_batches, arrow_rows
from souk.llm.tokens import encoder, read_spec

SEQUENCES_PER_BATCH = 512
MANIFEST = "shard int, token_file string, document_file string, documents long, tokens long"
DOCUMENTS = "id long, start long, ids binary"
_MANIFEST_ARROW = pa.schema([("shard", pa.int32()), ("token_file", pa.string()), ("document_file", pa.string()),
                             ("documents", pa.int64()), ("tokens", pa.int64())])
_INDEX = pa.schema([("id", pa.int64()), ("tokens", pa.int64())])
_DOCUMENTS_ARROW = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


class _ShardWriter:
    """Cuts a stream of ids into rows of equal length and writes them in batches."""

    def __init__(self, files: fs.FileSystem, token_path: str, index_path: str, length: int, dtype: str):
        self._length, self._dtype = length, np.dtype(dtype)
        ids = pa.list_(pa.from_numpy_dtype(self._dtype), length)
        self._schema = pa.schema([("tokens", ids), ("mask", pa.list_(pa.bool_(), length))])
        self._streams = [files.open_output_stream(token_path), files.open_output_stream(index_path)]
        self._tokens = pa.ipc.new_file(self._streams[0], self._schema)
        self._index = pa.ipc.new_file(self._streams[1], _INDEX)
        self._waiting: list[np.ndarray] = []
        self._held = 0
        self._documents: list[tuple[int, int]] = []
        self.documents = self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._documents.append((doc_id, len(ids)))
        self._waiting.append(ids.astype(self._dtype))
        self._held += len(ids)
        self.documents += 1
        self.tokens += len(ids)
        if self._held >= SEQUENCES_PER_BATCH * self._length:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        flat = np.concatenate(self._waiting) if self._waiting else np.zeros(0, self._dtype)
        step = SEQUENCES_PER_BATCH * self._length
        stop = len(flat) if last else len(flat) // step * step
        for at in range(0, stop, step):
            part = flat[at:min(at + step, stop)]
            real = len(part)
            part = np.pad(part, (0, -real % self._length))
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
                       for values in (part, np.arange(len(part)) < real)]
            self._tokens.write_batch(pa.record_batch(columns, schema=self._schema))
        self._waiting, self._held = [flat[stop:]], len(flat) - stop
        for batch in arrow_batches(self._documents, _INDEX):
            self._index.write_batch(batch)
        self._documents = []

    def close(self) -> None:
        self._flush(last=True)
        for part in (self._tokens, self._index, *self._streams):
            part.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, *, id_col: str = "doc_id",
                      text_col: str = "text", length: int = 2048) -> DataFrame:
    """Encode ``docs`` into token files under ``folder`` and return the manifest, which is also stored there.

    ``tokenizer`` is the path of a ``tokenizers`` file, read here only;
    ``end_id`` follows every document. ``folder`` must be on storage that all
    executors share.
    """
    spec = read_spec(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        task = TaskContext.get()
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        writer, end = None, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            if writer is None:
                writer = _ShardWriter(files, f"{path}/tokens-{name}", f"{path}/documents-{name}", length,
                                      "uint16" if encode.largest_id < 2**16 and end_id < 2**16 else "uint32")
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0), encode.encode(texts)):
                writer.add(doc_id.as_py(), np.frombuffer(ids + end, "<u4"))
        if writer is not None:
            writer.close()
            row = (task.partitionId(), f"tokens-{name}", f"documents-{name}", writer.documents, writer.tokens)
            yield from arrow_batches([row], _MANIFEST_ARROW)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shards = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _open(folder: str, name: str) -> pa.RecordBatchFileReader:
    files, path = fs.FileSystem.from_uri(folder)
    local = isinstance(files, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else files.open_input_file(f"{path}/{name}"))


def read_sequence(folder: str, token_file: str, row: int) -> tuple[np.ndarray, pa.Array]:
    """Sequence ``row`` of a token file and its mask, as views of the file."""
    batch = _open(folder, token_file).get_batch(row // SEQUENCES_PER_BATCH)
    tokens, mask = (column[row % SEQUENCES_PER_BATCH].values for column in batch.columns)
    return tokens.to_numpy(), mask


def _shard_documents(folder: str, token_file: str, document_file: str, start: int) -> Iterator[tuple]:
    tokens = _open(folder, token_file)
    chunks = (tokens.get_batch(i).column(0).flatten().to_numpy() for i in range(tokens.num_record_batches))
    chunk = np.zeros(0, "uint16")
    index = _open(folder, document_file)
    for doc_id, size in arrow_rows(index.get_batch(i) for i in range(index.num_record_batches)):
        parts, missing = [], size
        while missing:
            if not len(chunk):
                chunk = next(chunks)
            part, chunk = chunk[:missing], chunk[missing:]
            parts.append(part.astype("<u4").tobytes())
            missing -= len(part)
        yield doc_id, start, b"".join(parts)
        start += size


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the manifest,
    one row per shard, is read by the driver.
    """
    shards, start = [], 0
    for shard in sorted(spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect()):
        shards.append((shard.token_file, shard.document_file, start))
        start += shard.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (doc for shard in arrow_rows(batches) for doc in _shard_documents(folder, *shard))
        return arrow_batches(documents, _DOCUMENTS_ARROW)

    listed = spark.createDataFrame(shards, "token_file string, document_file string, start long")
    return listed.repartition(max(1, len(shards))).mapInArrow(read, DOCUMENTS)
