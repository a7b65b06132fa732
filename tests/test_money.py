import pytest

from souk.operators import settlement as M
from souk.plans import money as jobs
from souk.sources.calls import CALL_LOG_SUMMARY_SQL
from tests.oracle import assert_same, duck

CASES = [
    (jobs.ingest_api_calls, CALL_LOG_SUMMARY_SQL),
    (jobs.screen_payments, M.SCREEN_PAYMENTS_SQL),
    (jobs.match_payments, M.MATCH_PAYMENTS_SQL),
    (jobs.settle_payments, M.SETTLE_PAYMENTS_SQL),
    (jobs.adjust_stock, M.ADJUST_STOCK_SQL),
    (jobs.wallet_deltas, M.WALLET_DELTAS_SQL),
    (jobs.hold_earnings, M.HOLD_EARNINGS_SQL),
    (jobs.ledger_entries, M.LEDGER_ENTRIES_SQL),
    (jobs.attach_payment_references, M.ATTACH_PAYMENT_REFERENCES_SQL),
    (jobs.payable_checkouts, M.PAYABLE_CHECKOUTS_SQL),
    (jobs.cancel_checkouts, M.CANCEL_CHECKOUTS_SQL),
    (jobs.release_earnings, M.RELEASE_EARNINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_money_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_order_confirmations_keys(spark, sf001):
    got = jobs.order_confirmations(spark, sf001).drop("message")
    assert_same(got, duck(sf001), M.ORDER_CONFIRMATIONS_KEYS_SQL)
