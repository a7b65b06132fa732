"""Sales reports, recommendations and merged accounts: hand-written cases, and whole tables against their SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from souk.operators import account_merge, sales
from souk.plans import accounts, money
from souk.sources.tables import Tables
from tests.builders import rows_of, tables
from tests.oracle import assert_same, duck

JAN, FEB, MAR = (dt.datetime(2026, month, day) for month, day in ((1, 31), (2, 1), (3, 5)))


def checkout(key, user="u1", total=10, status="paid", at=JAN, verified=JAN.replace(tzinfo=dt.timezone.utc)):
    return {"id": key, "user_id": user, "total_amount": total, "payment_status": status, "created_at": at,
            "payment_verified_at": verified}


def line(key, checkout_id, product="p1", subtotal=10, split=(1, 9), quantity=1, at=JAN):
    return {"id": key, "checkout_id": checkout_id, "product_id": product, "seller_id": "s", "quantity": quantity,
            "unit_price": subtotal, "subtotal": subtotal, "commission_amount": split[0], "seller_earning": split[1],
            "created_at": at}


@pytest.mark.parametrize("job, sql", [
    (money.audit_checkouts, sales.AUDIT_CHECKOUTS_SQL), (money.buyer_cohorts, sales.BUYER_COHORTS_SQL),
    (money.category_sales, sales.CATEGORY_SALES_SQL), (money.recommend_products, sales.RECOMMEND_PRODUCTS_SQL),
    (accounts.merge_accounts, account_merge.MERGE_ACCOUNTS_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_every_fault_of_a_checkout_is_named(spark):
    t = tables(spark, checkouts=[
        checkout("right"), checkout("cent", total="949.10"), checkout("empty", verified=None), checkout("total", total=11),
        checkout("open", status="pending", verified=None), checkout("offset", total=20)],
        order_lines=[
            line("1", "right"), line("2", "cent", subtotal="949.10", split=("142.37", "806.74")), line("3", "total"),
            line("4", "gone", quantity=2), line("5", "offset", split=(2, 9)), line("6", "offset", split=(0, 9))])
    got = {r.checkout_id: (r.reasons, r.split_gap) for r in sales.audit_checkouts(t).collect()}
    assert got == {
        "cent": (["split"], Decimal("0.01")), "empty": (["no_lines", "not_verified"], 0), "total": (["total"], 0),
        "gone": (["no_checkout", "line_amount"], 0), "offset": (["split"], 0)}


def test_cohorts_count_calendar_months(spark):
    t = tables(spark, checkouts=[
        checkout("1"), checkout("2", at=FEB), checkout("3", at=FEB), checkout("4", user="u2"), checkout("5", user="u3", at=MAR),
        checkout("6", at=None), checkout("7", status="pending", at=MAR)])
    assert rows_of(sales.buyer_cohorts(t), "cohort", "months_since", "cohort_size", "buyers", "spent") == [
        (dt.date(2026, 1, 1), 0, 2, 2, 20), (dt.date(2026, 1, 1), 1, 2, 1, 20), (dt.date(2026, 3, 1), 0, 1, 1, 10)]


def test_a_line_counts_in_every_category_of_its_product(spark):
    t = tables(spark, checkouts=[checkout("1"), checkout("2", user="u2"), checkout("3", status="failed")],
               order_lines=[line("1", "1"), line("2", "2"), line("3", "2"), line("4", "2", product="p2"), line("5", "3")],
               categories=[{"id": c, "name": "Same", "slug": c} for c in "ab"],
               product_categories=[{"product_id": "p1", "category_id": c} for c in ("a", "b", "gone")])
    got = {r.category_id: (r.lines, r.sales, r.buyers) for r in sales.category_sales(t).collect()}
    assert got == {"a": (3, 30, 2), "b": (3, 30, 2), None: (1, 10, 1)}


def test_recommendations_leave_out_what_is_owned_or_unavailable(spark):
    baskets = ["ac"] * 3 + ["bc"] * 2 + ["ad"] * 4
    t = tables(spark, checkouts=[checkout(str(i), user=f"x{i}") for i in range(len(baskets))] + [checkout("me", user="me")],
               order_lines=[line(f"{i}{p}", str(i), product=p) for i, basket in enumerate(baskets) for p in basket]
               + [line(f"me{i}{p}", "me", product=p) for i, p in enumerate("aab")],
               products=[{"id": p, "seller_id": "s", "name": p, "slug": p, "price": 1, "status": "approved",
                          "stock_quantity": None if p == "d" else 5} for p in "abcd"])
    mine = sales.recommend_products(t).where("user_id = 'me'")
    assert rows_of(mine, "rank", "product_id", "score") == [(1, "c", 5)]


def test_merged_accounts_keep_their_history(spark):
    def user(key, email, at=JAN):
        return {"id": key, "email": email, "created_at": at, "full_name": key, "password_hash": "-", "role": "customer"}

    def review(key, user_id, product, at):
        return {"id": key, "user_id": user_id, "product_id": product, "rating": 4, "created_at": at}

    t = tables(
        spark, users=[
            user("old", "Ann@x.test"), user("new", "ann@x.test", FEB), user("spaced", " ann@x.test"), user("blank1", " "),
            user("blank2", " "), user("buyer", "bo@x.test"), user("shop", "BO@x.test", None), user("two1", "cy@x.test"),
            user("two2", "cy@x.test")],
        sellers=[{"id": f"s-{u}", "user_id": u, "store_name": u} for u in ("shop", "two1", "two2")],
        checkouts=[checkout("1", user="new"), checkout("2", user="buyer"), checkout("3", user="old")],
        blog_posts=[{"id": "b", "author_id": "new", "title": "t", "slug": "t", "content": "c"}],
        categories=[{"id": "c", "name": "c", "slug": "c", "created_by": "buyer"}],
        reviews=[review("r1", "old", "p", JAN), review("r2", "new", "p", FEB), review("r3", "new", "q", None),
                 review("r4", "old", "q", JAN), review("r5", "two1", "p", JAN), review("r6", "two2", "p", JAN)])
    merged = account_merge.merge_accounts(t)
    assert rows_of(merged.report, *merged.report.columns) == [("buyer", "shop", 1, 0, 0, 0), ("new", "old", 1, 1, 1, 1)]
    assert rows_of(merged["several_stores"], "user_id") == [("two1",), ("two2",)]
    assert rows_of(merged["checkouts"], "id", "user_id") == [("1", "old"), ("2", "shop"), ("3", "old")]
    assert rows_of(merged["blog_posts"], "author_id") == [("old",)]
    assert rows_of(merged["categories"], "created_by") == [("shop",)]
    assert rows_of(merged["reviews"], "id", "user_id") == [("r2", "old"), ("r4", "old"), ("r5", "two1"), ("r6", "two2")]
    assert rows_of(merged["ratings"], "product_id") == [("p",), ("q",)]
    again = account_merge.merge_accounts(Tables({name: merged[name] for name in account_merge.TABLES}))
    assert again.report.isEmpty()
