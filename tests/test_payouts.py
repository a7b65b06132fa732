import pytest

from souk.operators import payouts as P
from souk.plans import money as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.request_withdrawals, P.REQUEST_WITHDRAWALS_SQL),
    (jobs.decide_withdrawals, P.DECIDE_WITHDRAWALS_SQL),
    (jobs.apply_transfer_results, P.APPLY_TRANSFER_RESULTS_SQL),
    (jobs.reconcile_wallets, P.RECONCILE_WALLETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_payouts_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
