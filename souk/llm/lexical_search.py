"""Rank documents for text queries by their words, exactly, over any number of documents.

A document's impact vector says how much each word adds there; a query's
vector holds the words' weights, rarer words weighing more. The score is their
inner product, in whole numbers:

- terms are runs of letters and digits of any script (ASCII letters lower-cased);
- a term that ``df`` of ``N`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``;
- its impact is ``1e9 * tf div (1000 * tf + 20 * m)`` with ``m = 50 + 50 * n * N div L``,
  where the document has ``n`` of all ``L`` terms.

Each task orders its documents' vectors by length and takes them in buckets,
longest first. A bucket whose longest vector can't reach a query's current k-th
score is skipped for that query (Cauchy-Schwarz). Inside a bucket the query's
heaviest coordinates are summed first; a document whose sum, plus the most that
the other coordinates can add, stays below the k-th score is left out, and the
rest are scored exactly. A first search over the longest vectors gives all tasks
a k-th score to start from.

Queries are handled in blocks of bounded vocabulary, each searched against all
documents; only a block's words, their weights and its k-th scores go through
the driver. NULL and empty texts have no terms. Rows that share a query id
form one query with the terms of all. Repeated documents are ranked one by one.
An empty table on either side gives an empty result.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.scratch import arrow_rows, written

# Distinct words of a block of queries; a single query with more forms a block of its own.
BLOCK_TERMS = 100_000
BUCKET_ROWS = 4096
# One document in so many is searched first, the longest vectors, to find k-th scores to start from.
FIRST_SHARE = 50
# Share of a query's length that its first, heaviest coordinates hold.
HEAVY_SHARE = 0.8
# Bounds are computed in doubles: this keeps their rounding errors on the safe side.
SLACK = 1 + 1e-9

# Stands for NULL ids inside tasks.
NO_ID = -(1 << 63)

HITS = "query_id long, doc_id long, score long"
_COUNTS = "doc_id long, n long, terms binary, counts binary"
_VECTORS = "doc_id long, length double, terms binary, impacts binary"
_COUNTS_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])
_VECTORS_ARROW = pa.schema([("doc_id", pa.int64()), ("length", pa.float64()), ("terms", pa.binary()),
                            ("impacts", pa.binary())])
_HITS_ARROW = pa.schema([("query_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
# ASCII letters become lower case, other ASCII but digits becomes a space; bytes of other characters stay.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array((sorted(set(terms(t.as_py()))) for t in texts), type=pa.list_(pa.binary()))


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[dict[int, list[bytes]]]:
    """Queries with their distinct terms, in blocks that together hold at most ``BLOCK_TERMS``."""
    query_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    rows = queries.select(query_id.alias("id"), F.explode(_distinct_terms(text_col)).alias("term"))
    block, size, last = {}, 0, object()
    for row in rows.distinct().orderBy("id").toLocalIterator():
        if row.id != last and size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
        last, size = row.id, size + 1
        block.setdefault(row.id, []).append(bytes(row.term))
    if block:
        yield block


def _packed(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array((row.astype("<i4").tobytes() for row in rows), pa.binary())


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document: number of all terms, and the block's terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                sizes.append(len(words))
                found.append(np.unique([vocabulary[w] for w in words if w in vocabulary], return_counts=True))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), _packed(f[0] for f in found),
                                   _packed(f[1] for f in found)], schema=_COUNTS_ARROW)

    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return docs.select(doc_id.alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(count, _COUNTS)


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each term of the block; tasks add up their own documents first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms)
        seen = np.flatnonzero(held)
        yield pa.record_batch([pa.array(seen), pa.array(held[seen])], names=["term", "df"])

    rows = counted.select("terms").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    out = np.zeros(n_terms, np.int64)
    for term, df in rows.collect():
        out[term] = df
    return out


def _impact_vectors(counted: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """Each document's impacts of the block's terms, and that vector's length; documents without any are left out."""
    # Decimals, since n * N can exceed 64 bits.
    m = F.expr(f"50 + (50 * cast(n as decimal(18, 0)) * {documents}BD) div {all_terms}BD")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            impacts = []
            for m, counts in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                tf = np.frombuffer(counts, "<i4").astype(np.int64)
                impacts.append(1_000_000_000 * tf // (1000 * tf + 20 * m))
            lengths = pa.array([math.sqrt(np.square(i, dtype=float).sum()) for i in impacts], pa.float64())
            yield pa.record_batch([batch.column(0), lengths, batch.column(2), _packed(impacts)], schema=_VECTORS_ARROW)

    rows = counted.where(F.octet_length("terms") > 0).select("doc_id", m.alias("m"), "terms", "counts")
    return rows.mapInArrow(weigh, _VECTORS)


class _Query:
    """A query's terms, heaviest first, with the best documents found so far; others must reach the score ``least``."""

    def __init__(self, query_id: int, found: np.ndarray, weights: np.ndarray, k: int, least: int):
        order = np.argsort(-weights, kind="stable")
        self.id, self.terms, self.weights, self._k, self.least = query_id, found[order], weights[order], k, least
        squares = np.cumsum(np.square(self.weights, dtype=float))
        self.length = math.sqrt(squares[-1])
        self.heavy = int(np.searchsorted(squares, HEAVY_SHARE**2 * squares[-1])) + 1
        self.light_length = math.sqrt(max(squares[-1] - squares[min(self.heavy, len(squares)) - 1], 0.0))
        self.docs, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs, docs), np.append(self.scores, scores)
        best = np.lexsort((docs, -scores))[:self._k]
        self.docs, self.scores = docs[best], scores[best]
        if len(best) == self._k:
            self.least = max(self.least, int(self.scores[-1]))


class _Bucket:
    """Impact vectors of similar length, longest first, kept by document and by term."""

    def __init__(self, rows: list[tuple], n_terms: int):
        docs, lengths, found, impacts = zip(*rows)
        self.docs, self.lengths = np.array(docs, np.int64), np.array(lengths)
        self._found, self._values = np.frombuffer(b"".join(found), "<i4"), np.frombuffer(b"".join(impacts), "<i4")
        sizes = np.array([len(f) // 4 for f in found])
        self._ends = np.cumsum(sizes)
        order = np.argsort(self._found, kind="stable")
        self._rows, self._impacts = np.repeat(np.arange(len(rows)), sizes)[order], self._values[order].astype(np.int64)
        self._stops = np.searchsorted(self._found[order], np.arange(n_terms + 1))
        self._most = np.zeros(n_terms, np.int64)
        np.maximum.at(self._most, self._found, self._values)
        self._weights = np.zeros(n_terms, np.int64)

    def _heavy_scores(self, query: _Query) -> np.ndarray:
        total = np.zeros(len(self.docs), np.int64)
        for term, weight in zip(query.terms[:query.heavy].tolist(), query.weights[:query.heavy].tolist()):
            held = slice(self._stops[term], self._stops[term + 1])
            # A document holds a term once, so no row repeats within a slice.
            total[self._rows[held]] += weight * self._impacts[held]
        return total

    def _exact_scores(self, query: _Query, rows: np.ndarray) -> np.ndarray:
        self._weights[query.terms] = query.weights
        scores = np.zeros(len(rows), np.int64)
        for i, row in enumerate(rows.tolist()):
            held = slice(self._ends[row - 1] if row else 0, self._ends[row])
            scores[i] = self._weights[self._found[held]] @ self._values[held].astype(np.int64)
        self._weights[query.terms] = 0
        return scores

    def search(self, query: _Query) -> None:
        least = max(query.least, 1)
        if query.length * self.lengths[0] * SLACK < least:
            return
        light = slice(query.heavy, None)
        rest = np.minimum(float(query.weights[light] @ self._most[query.terms[light]]),
                          query.light_length * self.lengths)
        near = np.flatnonzero(self._heavy_scores(query) + rest * SLACK >= least)
        if len(near):
            scores = self._exact_scores(query, near)
            query.add(self.docs[near][scores >= least], scores[scores >= least])


def _search(vectors: DataFrame, queries: list[tuple], n_terms: int, k: int, least: dict[int, int]) -> DataFrame:
    """The ``k`` best documents of each task for each query, but for those below the query's ``least`` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = [_Query(query_id, found, weights, k, least.get(query_id, 1)) for query_id, found, weights in queries]
        rows = arrow_rows(batches)
        while bucket := list(itertools.islice(rows, BUCKET_ROWS)):
            bucket = _Bucket(bucket, n_terms)
            for query in state:
                bucket.search(query)
        for query in state:
            ids = np.full(len(query.docs), query.id, np.int64)
            yield pa.record_batch([pa.array(ids), pa.array(query.docs), pa.array(query.scores)], schema=_HITS_ARROW)

    return _best(vectors.sortWithinPartitions(F.desc("length")).mapInArrow(run, HITS), k)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: dict[int, list[bytes]], k: int, id_col: str, text_col: str) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for found in block.values() for t in found}))}
    n_terms = len(vocabulary)
    counted = written(_term_counts(docs, vocabulary, id_col, text_col), "term-counts")
    documents, all_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = _document_frequencies(counted, n_terms).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies])
    queries = []
    for query_id, found in block.items():
        numbers = np.array([vocabulary[term] for term in found])
        queries.append((query_id, numbers, weights[numbers]))
    vectors = written(_impact_vectors(counted, documents, max(all_terms, 1)), "impact-vectors")
    long = vectors.agg(F.percentile_approx("length", 1 - 1 / FIRST_SHARE)).first()[0]
    first = _search(vectors.where(F.col("length") >= F.lit(long)), queries, n_terms, k, {})
    least = {query_id: score for query_id, score in first.where(F.col("rank") == k).select("query_id", "score").collect()}
    return written(_search(vectors, queries, n_terms, k, least), "hits")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, *, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only scores above 0 count; equal scores rank by ascending ``doc_id``.
    """
    found = [_search_block(docs, block, k, id_col, text_col)
             for block in _query_blocks(queries, query_id_col, query_text_col)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"{HITS}, rank int")]
    hits = functools.reduce(DataFrame.union, found)
    return hits.select(*[F.nullif(c, F.lit(NO_ID)).alias(c) if c.endswith("_id") else c
                         for c in ("query_id", "rank", "doc_id", "score")])
