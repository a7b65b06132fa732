import datetime as dt

from pyspark.sql import functions as F

from souk.sources.changes import append_rows, apply_changes
from tests.builders import frame, rows_of


def test_append_rows_fills_defaults_and_derives_ids(spark):
    users = frame(spark, "users", [{"id": "u1", "full_name": "A", "email": "a@x", "password_hash": "h",
                                    "role": "customer"}])
    new = spark.createDataFrame([("c1", "B", "b@x", "h")], "call_id string, full_name string, email string, "
                                "password_hash string")
    out = append_rows(users, new, defaults={"role": F.lit("customer")}, id_from=["call_id"], kind="user")
    again = append_rows(users, new, defaults={"role": F.lit("customer")}, id_from=["call_id"], kind="user")
    rows = {r.full_name: r for r in out.collect()}
    assert rows["B"].role == "customer" and rows["B"].phone is None and len(rows["B"].id) == 36
    assert sorted(r.id for r in out.collect()) == sorted(r.id for r in again.collect())


def test_apply_changes_latest_wins_and_deletes(spark):
    t0 = dt.datetime(2026, 1, 1)
    products = frame(spark, "products", [
        {"id": "p1", "seller_id": "s", "name": "Tea", "slug": "tea", "price": "1.00", "status": "pending",
         "created_at": t0},
        {"id": "p2", "seller_id": "s", "name": "Oil", "slug": "oil", "price": "2.00", "status": "pending"},
    ])
    changes = spark.createDataFrame(
        [("p1", 1, "approved", None, False), ("p1", 2, "rejected", "Green Tea", False), ("p2", 3, None, None, True)],
        "id string, seq long, status string, name string, gone boolean")
    out = apply_changes(products, changes, delete_col="gone")
    assert rows_of(out, "id", "name", "status") == [("p1", "Green Tea", "rejected")]
    assert out.columns == products.columns


def test_load_fails_naming_the_table_on_a_schema_difference(spark):
    import tempfile

    import pytest

    from souk.sources.tables import SchemaMismatch, load_tables

    folder = tempfile.mkdtemp(prefix="souk-schema-")
    spark.createDataFrame([("c1", "Tea", "tea", 1)], "id string, name string, slug string, extra int").write.parquet(
        f"{folder}/categories.parquet")
    with pytest.raises(SchemaMismatch, match="categories"):
        load_tables(spark, folder, ["categories"])
    good = frame(spark, "categories", [{"id": "c1", "name": "Tea", "slug": "tea"}])
    good.write.parquet(f"{folder}/good/categories.parquet")
    assert load_tables(spark, f"{folder}/good", ["categories"]).categories.count() == 1


def test_load_checks_every_file_and_a_rewritten_folder(spark, tmp_path, monkeypatch):
    import pytest

    from souk.sources import tables

    good = frame(spark, "categories", [{"id": "c1", "name": "Tea", "slug": "tea"}]).coalesce(1)
    path = f"{tmp_path}/a b/categories.parquet"
    for _ in range(3):
        good.write.mode("append").parquet(path)
    assert tables.load_tables(spark, f"{tmp_path}/a b", ["categories"]).categories.count() == 3
    good.drop("slug").write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="categories"):
        tables.load_tables(spark, f"{tmp_path}/a b", ["categories"])
    # Files that only Spark can open are checked one by one.
    monkeypatch.setattr(tables, "_file_per_schema", lambda spark, files: files)
    with pytest.raises(tables.SchemaMismatch, match="categories"):
        tables.load_tables(spark, f"{tmp_path}/a b", ["categories"])
