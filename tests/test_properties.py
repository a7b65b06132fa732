"""Properties: a batch of calls equals the same calls applied one at a time, and writers keep wallets reconciled."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from souk.operators import payouts as P
from souk.operators import settlement as M
from souk.sources import calls as K
from tests.builders import call, frame, rows_of, tables

NTZ = dt.datetime(2026, 11, 1, 9, 0)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _store(spark, verified):
    return tables(
        spark,
        users=[{"id": "us", "full_name": "Sam", "email": "sam@x", "password_hash": "h", "role": "seller"},
               {"id": "uc", "full_name": "Cy", "email": "Cy@X", "password_hash": "h", "role": "customer"}],
        sellers=[{"id": "s1", "user_id": "us", "store_name": "Stall", "is_verified": verified}],
        seller_wallets=[{"seller_id": "s1", "lifetime_sales": 0, "lifetime_commissions": 0,
                         "available_balance": "100.00", "pending_balance": 0, "reserved_balance": 0}],
    )


@SLOW
@given(amounts=st.lists(st.sampled_from(["50", 60, "abc", "0", 30.5, "100.001", 20, "-5", 100]), min_size=1,
                        max_size=5),
       verified=st.sampled_from([True, None, False]))
def test_withdrawal_requests_batch_equals_one_at_a_time(spark, amounts, verified):
    t = _store(spark, verified)
    calls = [call(i + 1, K.WITHDRAWAL_REQUEST, {"amount": a}, actor="us") for i, a in enumerate(amounts)]
    batch = [o for _, o in rows_of(P.request_withdrawals(t, frame(spark, "api_calls", calls)).report, "seq", "outcome")]
    state, one_by_one = t, []
    for c in calls:
        res = P.request_withdrawals(state, frame(spark, "api_calls", [c]))
        one_by_one.append(res.report.collect()[0].outcome)
        state = state.replace(
            seller_wallets=spark.createDataFrame(res["seller_wallets"].collect(), state.seller_wallets.schema),
            withdrawal_requests=spark.createDataFrame(res["withdrawal_requests"].collect(),
                                                      state.withdrawal_requests.schema),
        )
    assert batch == one_by_one


def test_settlement_keeps_wallets_reconciled(spark):
    line = {"id": "o1", "checkout_id": "c1", "product_id": "p1", "seller_id": "s1", "quantity": 1,
            "unit_price": "100.00", "subtotal": "100.00", "commission_amount": "15.00", "seller_earning": "85.00",
            "created_at": NTZ}
    t = tables(
        spark,
        users=[{"id": "u1", "full_name": "Ada", "email": "ada@x", "password_hash": "h", "role": "customer"}],
        sellers=[{"id": "s1", "user_id": "us", "store_name": "Stall", "is_verified": True}],
        products=[{"id": "p1", "seller_id": "s1", "name": "Tea", "slug": "tea", "price": "100.00",
                   "stock_quantity": 3, "status": "approved"}],
        checkouts=[{"id": "c1", "user_id": "u1", "total_amount": "100.00", "payment_status": "pending",
                    "order_status": "processing", "gateway_reference": "ref-1", "created_at": NTZ}],
        order_lines=[line],
        seller_wallets=[{"seller_id": "s1", "lifetime_sales": 0, "lifetime_commissions": 0,
                         "available_balance": 0, "pending_balance": 0, "reserved_balance": 0}],
    )
    assert P.reconcile_wallets(t).count() == 0
    log = frame(spark, "api_calls", [call(1, K.GATEWAY_VERIFY, {
        "reference": "ref-1", "status": "success", "currency": "NGN", "amount": 10000,
        "metadata": {"checkoutId": "c1", "userId": "u1"}})])
    res = M.settle_payments(t, log, persist=False)
    after = t.replace(checkouts=res["checkouts"], seller_wallets=res["seller_wallets"], products=res["products"])
    assert P.reconcile_wallets(after).count() == 0
    assert rows_of(res["products"], "id", "stock_quantity") == [("p1", 2)]
