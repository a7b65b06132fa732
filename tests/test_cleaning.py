"""Snapshot cleaning against a plain repeated removal, and its laws."""

import os
import re

import pyarrow.parquet as pq

from souk.operators import cleaning
from souk.operators import quality as Q
from souk.operators.cleaning import REFERENCES, TABLES, clean_snapshot
from souk.plans import catalog
from souk.sources.schemas import REQUIRED
from souk.sources.tables import load_tables
from tests.builders import frame, rows_of, tables


def broken(table, row):
    yield from (row[c] is None for c in REQUIRED.get(table, []))
    for column, value in row.items():
        if isinstance(value, str):
            yield len(value) > Q.MAX_LENGTH.get(column, len(value))
            yield value not in Q.ENUMS.get((table, column), [value])
    yield table == "reviews" and row["rating"] is not None and not 1 <= row["rating"] <= 5
    yield table == "sellers" and row["bank_code"] is not None and not re.fullmatch("[0-9]{1,5}", row["bank_code"])


def removed_one_by_one(data):
    """Reason of every removed row, found by going over all tables until nothing changes."""
    reasons = {table: {} for table in TABLES}
    ids = {table: {r.get("id") for r in rows} for table, rows in data.items()}
    for table, rows in data.items():
        first = next(iter(rows[0])) if rows else None
        lowest = {}
        keys = [(n, cols, bool(cond)) for n, (of, _, cols, cond) in enumerate(Q.UNIQUE_KEYS) if of == table]
        held = [[(n, *(r[c] for c in cols)) for n, cols, cond in keys
                 if None not in [r[c] for c in cols] and (not cond or r["status"] in ("pending", "processing"))] for r in rows]
        for r, mine in zip(rows, held):
            for key in mine:
                lowest[key] = min(lowest.get(key, r[first]), r[first])
        for i, (r, mine) in enumerate(zip(rows, held)):
            parents = [(r[column], parent) for child, column, parent in REFERENCES if child == table and r[column] is not None]
            if any(broken(table, r)):
                reasons[table][i] = "rule"
            elif any(lowest[key] < r[first] for key in mine):
                reasons[table][i] = "duplicate"
            elif any(value not in ids[parent] for value, parent in parents):
                reasons[table][i] = "missing_parent"
    changed = True
    while changed:
        changed = False
        gone = {table: {data[table][i].get("id") for i in found} for table, found in reasons.items()}
        for child, column, parent in REFERENCES:
            for i, r in enumerate(data[child]):
                if i not in reasons[child] and r[column] is not None and r[column] in gone[parent]:
                    reasons[child][i], changed = "removed_parent", True
    return sorted((table, "|".join(list(data[table][i].values())[:2]) if table.endswith("_categories")
                   else next(iter(data[table][i].values())), reason)
                  for table, found in reasons.items() for i, reason in found.items())


def test_cleaning_equals_repeated_removal(spark, sf0001):
    t = load_tables(spark, sf0001, TABLES)
    cleaned = clean_snapshot(t)
    data = {table: pq.read_table(os.path.join(sf0001, f"{table}.parquet")).to_pylist() for table in TABLES}
    assert rows_of(cleaned.report, "table", "row_key", "reason") == removed_one_by_one(data)
    rest = t.replace(**{table: cleaned[table] for table in TABLES})
    assert clean_snapshot(rest).report.count() == 0
    for check in (Q.check_rows, Q.check_unique, Q.check_foreign_keys):
        assert check(rest).count() == 0
    for table in TABLES:
        assert cleaned[table].count() + cleaned[f"quarantined_{table}"].count() == len(data[table])


def test_a_duplicate_takes_its_dependents_along(spark):
    user = {"email": "a@shop.example", "full_name": "A", "password_hash": "x", "role": "seller"}
    t = tables(spark, users=[{"id": "u1", **user}, {"id": "u2", **user}],
               sellers=[{"id": "s1", "user_id": "u2", "store_name": "S"}],
               products=[{"id": "p1", "seller_id": "s1", "name": "P", "slug": "p", "price": 1}])
    t = t.replace(blog_categories=spark.createDataFrame([("none", "none")], "blog_id string, category_id string"))
    assert rows_of(clean_snapshot(t).report, "table", "row_key", "reason") == [
        ("blog_categories", "none|none", "missing_parent"), ("products", "p1", "removed_parent"),
        ("sellers", "s1", "removed_parent"), ("users", "u2", "duplicate")]


def test_a_review_changes_from_the_rating_it_had(spark, sf001):
    stored = {r.id: r.rating for r in load_tables(spark, sf001, ["reviews"]).reviews.collect()}
    changes = catalog.rating_changes(spark, sf001).orderBy("seq").collect()
    for c in changes:
        assert (c.op == "insert") == (c.review_id not in stored) and (c.op == "delete") == (c.new_rating is None)
        assert c.old_rating == stored.get(c.review_id)
        stored[c.review_id] = c.new_rating
    assert len({c.call_id for c in changes}) == len(changes) > 0


def test_whole_rows_are_judged_without_a_shuffle(spark, monkeypatch, capsys):
    plans, store = {}, cleaning.stored

    def explained(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return store(df, name)

    monkeypatch.setattr(cleaning, "stored", explained)
    t = tables(spark, order_lines=[{"id": "l1", "checkout_id": "c1"}]).replace(blog_categories=frame(spark, "blog_categories", []))
    lost = cleaning.clean_snapshot(t).report
    assert [r.row_key for r in lost.collect()] == ["l1"]
    assert "hashpartitioning" not in plans["judged-order_lines"]
