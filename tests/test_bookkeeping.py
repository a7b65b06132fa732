"""Small cases with expected rows written by hand, and reports against their SQL."""

import datetime as dt
import os

import duckdb
import pytest

from souk.functions import json as J
from souk.functions.text import url_asset_id
from souk.operators import assets, bookkeeping
from souk.plans import content, money
from souk.sources.tables import load_tables
from tests.builders import tables


def test_a_body_is_exactly_one_json_value(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":', "", None, "[1]", "null"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").orderBy("i")
    assert [r.ok for r in rows.select(J.is_object(J.parse_body("body")).alias("ok")).collect()] == [True] * 2 + [False] * 8


def test_asset_ids_keep_all_that_follows_the_first_upload_part(spark):
    urls = ["https://x.example/upload/v12/shop/a.b.png", "https://x.example/upload/one/upload/two.jpg",
            "https://x.example/a.png", "https://x.example/upload/plain", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string").orderBy("i")
    got = [r.a for r in rows.select(url_asset_id("url").alias("a")).collect()]
    assert got == ["shop/a.b", "one/upload/two", None, "plain", None]


@pytest.mark.parametrize("job, sql", [
    (money.seller_statements, bookkeeping.SELLER_STATEMENTS_SQL), (money.bought_together, bookkeeping.BOUGHT_TOGETHER_SQL)])
def test_reports_equal_their_sql(spark, sf001, job, sql):
    con = duckdb.connect()
    for table in ("checkouts", "order_lines", "withdrawal_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(sf001, table)}.parquet'")
    con.execute("SET TimeZone = 'UTC'")
    got = sorted((tuple(map(str, r)) for r in job(spark, sf001).collect()))
    assert got == sorted(tuple(map(str, r)) for r in con.execute(sql).fetchall())


def test_unsettled_payments_leave_out_what_was_settled(spark, sf001):
    t = load_tables(spark, sf001, ["api_calls", "checkouts", "order_lines"])
    rows = money.unsettled_payments(spark, sf001).collect()
    assert rows and len({(r.checkout_id, r.reference) for r in rows}) == len(rows)
    assert "accepted" not in {r.reason for r in rows}
    paid = {(r.id, r.gateway_reference) for r in t.checkouts.where("payment_status = 'paid'").collect()}
    assert not paid & {(r.checkout_id, r.reference) for r in rows}


def test_pages_of_every_category_keep_all_categories(spark, sf001):
    rows = content.blogs_in_category(spark, sf001).collect()
    assert rows and all(r.category_slug in {c.slug for c in r.categories} and r.status == "published" for r in rows)
    assert max(r.rank for r in rows) <= 10
    documents = {r.id: r.categories for r in content.blog_documents(spark, sf001).collect()}
    assert all(documents[r.id] == r.categories for r in rows)


def test_image_manifest_keeps_the_latest_upload(spark):
    at = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    large = bytearray(assets.MAX_IMAGE_BYTES + 1)
    files = spark.createDataFrame(
        [("1", "products", "a.png", "image/png", bytearray(b"abc"), at[0]), ("2", "products", "a.png", "image/png", bytearray(b"xy"), at[1]),
         ("3", "blogs", "a.png", None, bytearray(b"n"), at[0]), ("4", "blogs", "b.jpg", "image/jpeg", large, at[0])],
        "file_id string, folder string, file_name string, mimetype string, content binary, uploaded_at timestamp")
    got = {r.file_id: (r.outcome, r.public_id, r.data_uri, r.uploads) for r in assets.ingest_images(files).collect()}
    assert got == {"2": ("accepted", "products/a", "data:image/png;base64,eHk=", 2), "3": ("not_an_image", None, None, 1),
                   "4": ("too_large", None, None, 1)}


def test_more_lines_are_paired_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(bookkeeping, "PAIRED_LINES", 1)
    t = tables(spark, checkouts=[{"id": f"c{n}", "payment_status": "paid"} for n in range(10)],
               order_lines=[{"id": f"l{n}{p}", "checkout_id": f"c{n}", "product_id": p} for n in range(10) for p in "ab"])
    related = bookkeeping.bought_together(t)
    related.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, related.collect())) == [("a", 1, "b", 10), ("b", 1, "a", 10)]
