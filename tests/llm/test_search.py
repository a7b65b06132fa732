import math
import re
from collections import Counter

import numpy as np
import pytest

from souk.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def every_score(docs, queries, k):
    """Score all documents for all queries in plain integers."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, tf, sum(tf.values())) for doc_id, tf in counted if tf]
    N, L = len(counted), sum(n for _, _, n in counted)
    df = Counter(term for _, tf, _ in counted for term in tf)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, tf, n in counted:
            m = 50 + 50 * n * N // L
            scores.append((-sum(
                math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
                for t in set(terms(text)) if t in tf), doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(400)] + ["Été", "ß", "漢字", "don't", "A1_b", "x\x00y"])
    share = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 120), p=share / share.sum()))) for i in range(900)]
    copies = [(1000 + i, docs[3][1]) for i in range(60)]
    odd = [(2000, None), (2001, ""), (2002, "... !"), (2003, "w1 " * 30_000)]
    queries = [(i, " ".join(rng.choice(words, 12))) for i in range(12)]
    return docs + copies + odd, [*queries, (90, docs[3][1]), (91, None), (92, "unheard of"), (93, "w0")]


@pytest.mark.parametrize(("block_terms", "bucket_rows", "k"), [(100_000, 4096, 50), (20, 64, 7)])
def test_search_equals_scoring_every_document(spark, texts, monkeypatch, block_terms, bucket_rows, k):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket_rows)
    docs, queries = texts
    found = lexical_search.search(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"),
                                  spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == every_score(docs, queries, k)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "a"), (5, "b"), (5, "c")], "item_id long, text string")
    found = [(r.query_id, r.rank, r.doc_id) for r in lexical_search.search(docs, queries).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 1, None), (None, 2, 1), (None, 3, 1), (5, 1, 2), (5, 2, None), (5, 3, 1), (5, 4, 1)], key=str)
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def test_job_over_a_table_folder(spark, texts, tmp_path):
    docs, queries = texts
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, jobs.matching_documents(spark, str(tmp_path)).collect())) == every_score(docs, queries, 50)
