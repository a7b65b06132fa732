"""Golden cases for the business rules, on small rows built by each test."""

import datetime as dt
import hashlib
import hmac
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from souk.functions.text import slug_plain, slug_strict, slug_trimmed, url_asset_id
from souk.operators import catalog as C
from souk.operators import payouts as P
from souk.operators import quality as Q
from souk.operators import settlement as M
from souk.sources import calls as K
from souk.streaming.payments import hmac_sha512_hex, label_webhooks
from tests.builders import call, frame, rows_of, tables

NTZ = dt.datetime(2026, 11, 1, 9, 0)


def test_slug_styles(spark):
    cases = [
        ("  Green Tea  ", "-green-tea-", "green-tea", "green-tea"),
        ("Oils - Balms", "oils---balms", "oils---balms", "oils-balms"),
        ("Tea !", "tea-", "tea-", "tea"),
        ("Café Crème", "caf-crme", "caf-crme", "caf-crme"),
        ("a b", "a-b", "a-b", "a-b"),
        ("!!!", "", "", ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", slug_plain("s").alias("p"), slug_trimmed("s").alias("t"), slug_strict("s").alias("x")).collect()
    assert sorted(tuple(r) for r in got) == sorted(cases)


def test_asset_id_from_url(spark):
    df = spark.createDataFrame([("https://x/upload/v123/products/a.b.jpg",), ("https://x/img/a.jpg",)], "u string")
    got = [r[0] for r in df.select(url_asset_id("u")).collect()]
    assert got == ["products/a.b", None]


def _shop(spark, **extra):
    base = dict(
        users=[{"id": "u1", "full_name": "Ada", "email": "ada@x", "password_hash": "h", "role": "customer"},
               {"id": "ua", "full_name": "Root", "email": "root@x", "password_hash": "h", "role": "admin"},
               {"id": "us", "full_name": "Sam", "email": "sam@x", "password_hash": "h", "role": "seller"}],
        sellers=[{"id": "s1", "user_id": "us", "store_name": "Stall", "is_verified": True,
                  "commission_rate": "15.00", "gateway_recipient_code": "RCP_1"}],
        products=[{"id": "p1", "seller_id": "s1", "name": "Tea", "slug": "tea", "price": "949.10",
                   "stock_quantity": 5, "status": "approved", "created_at": NTZ},
                  {"id": "p2", "seller_id": "s1", "name": "Soap", "slug": "soap", "price": "978.30",
                   "stock_quantity": 5, "status": "approved", "created_at": NTZ},
                  {"id": "p3", "seller_id": "s1", "name": "Oil", "slug": "oil", "price": "10.00",
                   "stock_quantity": 5, "status": "pending", "created_at": NTZ}],
    )
    base.update(extra)
    return tables(spark, **base)


def test_price_carts_decimal_rounding_and_whole_cart_rejection(spark):
    log = [
        call(1, K.CART_INIT, {"items": [{"product_id": "p1", "quantity": 1}]}, actor="u1"),
        call(2, K.CART_INIT, {"items": [{"product_id": "p2", "quantity": "1"}]}, actor="u1"),
        call(3, K.CART_INIT, {"items": [{"product_id": "p1", "quantity": 1}, {"product_id": "p3", "quantity": 1},
                                        {"product_id": "nope", "quantity": 1}]}, actor="u1"),
        call(4, K.CART_INIT, {"items": [{"product_id": "p1", "quantity": 3}, {"product_id": "p1", "quantity": 3}]},
             actor="u1"),
        call(5, K.CART_INIT, {"items": [{"product_id": "p1", "quantity": 1.5}]}, actor="u1"),
        call(6, K.CART_INIT, {"items": []}, actor="u1"),
        call(7, K.CART_INIT, {"items": [{"product_id": "p1", "quantity": 1}]}),
        call(8, K.CART_INIT, '{"items": [', actor="u1"),
    ]
    t = _shop(spark)
    res = M.price_carts(t, frame(spark, "api_calls", log))
    outcomes = dict(rows_of(res.report, "seq", "outcome"))
    assert outcomes == {1: "accepted", 2: "accepted", 3: "product_unavailable", 4: "accepted",
                        5: "invalid_item", 6: "empty_cart", 7: "unauthenticated", 8: "empty_cart"}
    lines = {r.product_id + str(r.quantity): r for r in res["order_lines"].collect()}
    assert (lines["p11"].commission_amount, lines["p11"].seller_earning) == (D("142.37"), D("806.73"))
    assert (lines["p21"].commission_amount, lines["p21"].seller_earning) == (D("146.75"), D("831.55"))
    totals = dict(rows_of(res.report, "seq", "n_lines"))
    assert totals[4] == 2 and totals[3] is None


def _paid_shop(spark, total="100.00", reference="ref-1", status="pending"):
    return _shop(
        spark,
        checkouts=[{"id": "c1", "user_id": "u1", "total_amount": total, "payment_status": status,
                    "order_status": "processing", "gateway_reference": reference, "created_at": NTZ}],
        order_lines=[{"id": "o1", "checkout_id": "c1", "product_id": "p1", "seller_id": "s1", "quantity": 1,
                      "unit_price": "100.00", "subtotal": "100.00", "commission_amount": "15.00",
                      "seller_earning": "85.00", "created_at": NTZ}],
        seller_wallets=[{"seller_id": "s1", "lifetime_sales": 0, "lifetime_commissions": 0,
                         "available_balance": "100.00", "pending_balance": 0, "reserved_balance": 0}],
    )


def _verify(seq, amount, reference="ref-1", checkout="c1", **kw):
    return call(seq, K.GATEWAY_VERIFY, {"reference": reference, "status": "success", "currency": "NGN",
                                        "amount": amount, "metadata": {"checkoutId": checkout, "userId": "u1"}}, **kw)


def test_match_payments_first_valid_payment_wins(spark):
    t = _paid_shop(spark)
    log = frame(spark, "api_calls", [_verify(1, 9999), _verify(2, 10000), _verify(3, 9999)])
    assert rows_of(M.match_payments(t, log), "seq", "outcome") == [
        (1, "amount_mismatch"), (2, "accepted"), (3, "already_processed")]


def test_null_reference_is_a_mismatch_and_latest_initialization_counts(spark):
    t = _paid_shop(spark, reference=None)
    log = frame(spark, "api_calls", [
        _verify(1, 10000),
        call(2, K.GATEWAY_INIT, {"checkoutId": "c1", "reference": "ref-2", "access_code": "a"}),
        _verify(3, 10000, reference="ref-1"),
        _verify(4, 10000, reference="ref-2"),
    ])
    assert rows_of(M.match_payments(t, log), "seq", "outcome") == [
        (1, "reference_mismatch"), (3, "reference_mismatch"), (4, "accepted")]


def test_settlement_outputs_and_replay_changes_nothing(spark):
    t = _paid_shop(spark)
    log = frame(spark, "api_calls", [_verify(1, 10000), _verify(2, 10000, call_id="call-1b")])
    res = M.settle_payments(t, log, persist=False)
    assert res.report.count() == 1
    wallet = res["seller_wallets"].collect()[0]
    assert (wallet.pending_balance, wallet.lifetime_sales) == (D("85.00"), D("100.00"))
    assert res["holds"].count() == 1
    credits = rows_of(res["ledger"], "source_type", "amount")
    assert credits == [("commission", D("15.00")), ("seller_sale", D("85.00"))]
    again = M.settle_payments(t.replace(checkouts=res["checkouts"]), log, persist=False)
    assert again.report.count() == 0


def test_release_boundary_is_inclusive_to_the_microsecond(spark):
    t = _paid_shop(spark)
    as_of = dt.datetime(2026, 12, 1, 1, 0, tzinfo=dt.timezone.utc)
    holds = spark.createDataFrame(
        [("o1", "s1", D("10.00"), as_of), ("o2", "s1", D("20.00"), as_of + dt.timedelta(microseconds=1))],
        "order_id string, seller_id string, amount decimal(12,2), available_at timestamp")
    res = M.release_earnings(t, holds, as_of=as_of)
    row = res.report.collect()[0]
    assert (row.released_holds, row.released_amount) == (1, D("10.00"))


def test_cancel_without_and_with_restock(spark):
    t = _paid_shop(spark)
    t = t.replace(order_lines=t.order_lines.withColumn("quantity", F.lit(2)))
    log = frame(spark, "api_calls", [call(1, K.CHECKOUT_CANCEL, {"checkoutId": "c1"}, actor="u1"),
                                     call(2, K.CHECKOUT_CANCEL, {"checkoutId": "c1"}, actor="u1")])
    res = M.cancel_checkouts(t, log)
    assert rows_of(res.report, "seq", "outcome") == [(1, "cancelled"), (2, "not_found")]
    assert res["checkouts"].count() == 0 and res["order_lines"].count() == 0
    restocked = M.cancel_checkouts(t, log, restock=True)["stock"].collect()[0]
    assert (restocked.old_stock, restocked.new_stock) == (5, 7)


def test_withdrawal_requests_see_the_reduced_balance(spark):
    t = _paid_shop(spark)
    log = frame(spark, "api_calls", [
        call(i + 1, K.WITHDRAWAL_REQUEST, {"amount": a}, actor="us") for i, a in enumerate(["150", 60, "50.00", 30])
    ])
    res = P.request_withdrawals(t, log)
    assert [o for _, o in rows_of(res.report, "seq", "outcome")] == [
        "insufficient_balance", "accepted", "insufficient_balance", "open_request_exists"]
    w = res["seller_wallets"].collect()[0]
    assert (w.available_balance, w.reserved_balance) == (D("40.00"), D("60.00"))


def _with_request(spark, status="pending"):
    t = _paid_shop(spark)
    w = t.seller_wallets.withColumn("available_balance", F.lit(D("40.00"))).withColumn(
        "reserved_balance", F.lit(D("60.00")))
    req = frame(spark, "withdrawal_requests", [{"id": "w1", "seller_id": "s1", "amount": "60.00", "status": status}])
    return t.replace(seller_wallets=w, withdrawal_requests=req)


def test_rejected_or_failed_withdrawals_refund_the_reserve(spark):
    t = _with_request(spark)
    reject = frame(spark, "api_calls", [call(1, K.WITHDRAWAL_DECIDE, {"requestId": "w1", "decision": "reject"},
                                             actor="ua")])
    res = P.decide_withdrawals(t, reject)
    w = res["seller_wallets"].collect()[0]
    assert (w.available_balance, w.reserved_balance) == (D("100.00"), D("0.00"))
    fail = frame(spark, "api_calls", [
        call(1, K.WITHDRAWAL_DECIDE, {"requestId": "w1", "decision": "approve"}, actor="ua"),
        call(2, K.TRANSFER_RESULT, {"requestId": "w1", "ok": False, "error": "declined"}),
    ])
    res = P.apply_transfer_results(t, fail)
    w = res["seller_wallets"].collect()[0]
    assert (w.available_balance, w.reserved_balance) == (D("100.00"), D("0.00"))
    assert res["ledger"].count() == 0


def test_paid_withdrawal_posts_one_debit(spark):
    t = _with_request(spark)
    log = frame(spark, "api_calls", [
        call(1, K.WITHDRAWAL_DECIDE, {"requestId": "w1", "decision": "approve"}, actor="ua"),
        call(2, K.WITHDRAWAL_DECIDE, {"requestId": "w1", "decision": "approve"}, actor="ua"),
        call(3, K.TRANSFER_RESULT, {"requestId": "w1", "ok": True, "reference": "r", "transfer_code": "TRF"}),
        call(4, K.TRANSFER_RESULT, {"requestId": "w1", "ok": True}),
    ])
    assert rows_of(P.decide_withdrawals(t, log).report, "seq", "outcome") == [(1, "approved"), (2, "not_pending")]
    res = P.apply_transfer_results(t, log)
    assert rows_of(res.report, "seq", "outcome") == [(3, "paid"), (4, "not_processing")]
    w = res["seller_wallets"].collect()[0]
    assert (w.available_balance, w.reserved_balance) == (D("40.00"), D("0.00"))
    assert rows_of(res["ledger"], "entry_type", "amount") == [("debit", D("60.00"))]


def test_product_documents_empty_children_are_empty_arrays(spark):
    t = _shop(
        spark,
        categories=[{"id": "c1", "name": "A", "slug": "a"}, {"id": "c2", "name": "B", "slug": "b"}],
        product_categories=[{"product_id": "p1", "category_id": "c1"}, {"product_id": "p1", "category_id": "c2"},
                            {"product_id": "p1", "category_id": "missing"}],
        reviews=[{"id": f"r{i}", "user_id": "u1", "product_id": "p1", "rating": 5} for i in range(3)],
    )
    docs = {r.id: r for r in C.product_documents(t).collect()}
    assert (len(docs["p1"].categories), len(docs["p1"].reviews)) == (2, 3)
    assert (docs["p2"].categories, docs["p2"].reviews) == ([], [])


def test_purchase_history_review_is_the_buyers_own(spark):
    t = _paid_shop(spark, status="paid")
    t = t.replace(reviews=frame(spark, "reviews", [{"id": "r1", "user_id": "ua", "product_id": "p1", "rating": 4}]))
    item = C.purchase_history(t).collect()[0].products[0]
    assert item.review is None and item.has_review is False


def test_ratings_round_half_up_from_the_exact_mean(spark):
    ratings = [5, 4, 4] + [5] + [4] * 200
    reviews = [{"id": f"a{i}", "user_id": "u", "product_id": "p1", "rating": r} for i, r in enumerate(ratings[:3])]
    reviews += [{"id": f"b{i}", "user_id": "u", "product_id": "p2", "rating": r} for i, r in enumerate(ratings[3:])]
    t = _shop(spark, reviews=reviews)
    got = {r.product_id: (r.average_rating, r.review_count) for r in C.product_ratings(t).collect()}
    assert got == {"p1": (D("4.33"), 3), "p2": (D("4.00"), 201), "p3": (D("0.00"), 0)}


def test_listing_visibility_rules(spark):
    t = _shop(spark, categories=[{"id": "c1", "name": "Skin", "slug": "skin-care"}],
              product_categories=[{"product_id": "p1", "category_id": "c1"},
                                  {"product_id": "p3", "category_id": "c1"}])
    t = t.replace(products=t.products.withColumn(
        "stock_quantity", F.when(F.col("id") == "p1", 0).otherwise(F.col("stock_quantity"))))
    assert "p1" not in [r.id for r in C.storefront(t).collect()]
    assert [r.id for r in C.products_in_categories(t, "skin-care").collect()] == ["p1"]
    assert sorted(r.product_id for r in C.category_rankings(t).collect()) == ["p1", "p3"]


def test_open_withdrawals_per_seller_and_null_references(spark):
    t = _shop(spark,
              withdrawal_requests=[{"id": "w1", "seller_id": "s1", "amount": 1, "status": "pending"},
                                   {"id": "w2", "seller_id": "s1", "amount": 1, "status": "processing"}],
              checkouts=[{"id": "c1", "user_id": "u1", "total_amount": 1},
                         {"id": "c2", "user_id": "u1", "total_amount": 1}])
    got = rows_of(Q.check_unique(t), "key_name", "key_value", "copies")
    assert got == [("withdrawal_requests.open_per_seller", "s1", 2)]


def test_webhook_signatures(spark):
    secret = "whsec_made_up_for_this_test"  # made up for the test, not a real key
    good = json.dumps({"event": "charge.success", "data": {"reference": "R1"}})
    other = json.dumps({"event": "transfer.success", "data": {"reference": "R2"}})
    def sign(body):
        return hmac.new(secret.encode(), body.encode(), hashlib.sha512).hexdigest()

    calls = frame(spark, "api_calls", [
        call(1, K.WEBHOOK, good, signature="00" * 64),
        call(2, K.WEBHOOK, other, signature=sign(other)),
        call(3, K.WEBHOOK, good, signature=sign(good)),
    ])
    got = rows_of(label_webhooks(calls, secret), "seq", "outcome", "reference")
    assert got == [(1, "bad_signature", "R1"), (2, "ignored", "R2"), (3, "passed", "R1")]
    text = "café \U0001F600"
    expect = hmac.new(secret.encode(), text.encode(), hashlib.sha512).hexdigest()
    assert spark.createDataFrame([(text,)], "b string").select(hmac_sha512_hex(F.col("b"), secret)).first()[0] == expect


def test_seller_dashboard_without_activity_has_empty_parts(spark):
    from souk.plans.dashboard import seller_dashboard, seller_dashboard_parts

    t = _shop(spark)
    t = t.replace(sellers=t.sellers.unionByName(frame(spark, "sellers", [{"id": "s2", "user_id": "ux",
                                                                         "store_name": "Quiet"}])))
    doc = {r.seller_id: r for r in seller_dashboard(t).collect()}["s2"]
    assert (doc.products, doc.blogs, doc.orders, doc.payments, doc.withdrawals, doc.wallet) == ([], [], [], [], [], None)
    parts = seller_dashboard_parts(t)
    assert parts["products"].where("seller_id = 's1'").count() == 3


def test_cascade_delete_follows_the_key_graph_and_refuses_referenced_rows(spark):
    t = _paid_shop(spark)
    t = t.replace(
        product_categories=frame(spark, "product_categories", [{"product_id": "p2", "category_id": "c1"}]),
        reviews=frame(spark, "reviews", [{"id": "r1", "user_id": "u1", "product_id": "p2", "rating": 4}]),
    )
    keys = spark.createDataFrame([("p1",), ("p2",)], "id string")
    res = Q.cascade_delete(t, keys)
    assert rows_of(res.report, "product_id", "deleted", "links_removed", "reviews_removed") == [
        ("p1", False, 0, 0), ("p2", True, 1, 1)]
    assert sorted(r.id for r in res["products"].collect()) == ["p1", "p3"]
    users = Q.cascade_delete(t, spark.createDataFrame([("us",), ("ua",)], "id string"), table="users")
    assert rows_of(users.report, "user_id", "deleted") == [("ua", True), ("us", False)]


def test_image_files_are_scanned_with_declared_types(spark):
    import os
    import tempfile

    from souk.operators.assets import ingest_images, read_image_files

    folder = tempfile.mkdtemp(prefix="souk-images-")
    for name, data in [("a.PNG", b"\x89PNG"), ("b.txt", b"hello")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    files = read_image_files(spark, folder, 'products')
    assert dict(rows_of(files, "file_id", "mimetype"))[f"file:{folder}/a.PNG"] == "image/png"
    manifest = {r.file_name: r for r in ingest_images(files).collect()}
    assert manifest["a.PNG"].outcome == "accepted" and manifest["a.PNG"].data_uri == "data:image/png;base64,iVBORw=="
    assert manifest["b.txt"].outcome == "not_an_image"
