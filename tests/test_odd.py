"""Invariants over the small table copy that carries NULLs, redelivered calls and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from souk.operators import catalog as C
from souk.operators import quality as Q
from souk.operators import settlement as M
from souk.sources.calls import call_log_summary, distinct_calls
from souk.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def _unique(df, *cols):
    return df.groupBy(*cols).count().where(F.col("count") > 1).count() == 0


def test_one_row_per_call(odd):
    calls = distinct_calls(odd.api_calls)
    assert _unique(calls, "call_id")
    assert calls.count() == odd.api_calls.select("call_id").distinct().count()


def test_summary_counts_add_up(odd):
    s = call_log_summary(odd.api_calls).agg(F.sum("calls"), F.sum("copies")).first()
    assert s[0] + s[1] == odd.api_calls.count()


def test_at_most_one_accepted_payment_per_checkout(odd):
    matched = M.match_payments(odd)
    assert _unique(matched, "call_id")
    assert _unique(matched.where(F.col("outcome") == "accepted"), "checkout_id")
    assert _unique(M.settle_payments(odd, persist=False).report, "checkout_id")


def test_documents_have_one_row_per_product(odd):
    docs = C.product_documents(odd)
    expected = odd.products.join(odd.sellers.select(F.col("id").alias("seller_id")), "seller_id", "left_semi")
    assert _unique(docs, "id") and docs.count() == expected.count()


def test_audit_rows_are_distinct(odd):
    assert _unique(Q.check_rows(odd), "table", "row_key", "rule")
    assert _unique(Q.check_foreign_keys(odd), "table", "column", "row_key")
