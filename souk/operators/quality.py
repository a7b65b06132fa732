"""Data-quality audits: the rules a relational store would enforce on write, checked over whole tables.

Each audit scans a table once: row rules become an array of broken-rule
names per row, exploded; key checks are grouped counts; reference checks
are anti-joins. Nothing collects, so audits scale with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.result import Result
from souk.sources.schemas import REQUIRED, SNAPSHOT_TABLES
from souk.sources.tables import Tables

# Maximum lengths in characters by column name; every status column allows 20.
MAX_LENGTH = {
    "name": 255, "full_name": 255, "email": 255, "slug": 255, "title": 255, "store_name": 255,
    "bank_name": 255, "account_name": 255, "gateway_recipient_code": 255,
    "phone": 30, "role": 20, "status": 20, "payment_status": 20, "order_status": 20, "account_number": 50,
}

# Allowed values, exact and case-sensitive, by (table, column).
ENUMS = {
    ("users", "role"): ["admin", "seller", "customer"],
    ("categories", "status"): ["active", "inactive"],
    ("products", "status"): ["pending", "approved", "rejected"],
    ("blog_posts", "status"): ["draft", "published"],
    ("checkouts", "payment_status"): ["pending", "paid", "failed", "refunded"],
    ("checkouts", "order_status"): ["processing", "shipped", "delivered", "cancelled"],
    ("withdrawal_requests", "status"): ["pending", "processing", "paid", "failed", "rejected"],
}


def row_key(table: str, df: DataFrame):
    if table in ("product_categories", "blog_categories"):
        return F.concat_ws("|", *[F.col(c) for c in df.columns[:2]])
    return F.col(df.columns[0])


def row_rules(table: str, df: DataFrame) -> list:
    rules = []
    for col in REQUIRED.get(table, []):
        rules.append(F.when(F.col(col).isNull(), F.lit(f"{col}:not_null")))
    for col in df.columns:
        if col in MAX_LENGTH:
            rules.append(F.when(F.length(col) > MAX_LENGTH[col], F.lit(f"{col}:length")))
        if (table, col) in ENUMS:
            rules.append(F.when(~F.col(col).isin(*ENUMS[(table, col)]), F.lit(f"{col}:enum")))
    if table == "reviews":
        rules.append(F.when(~F.col("rating").between(1, 5), F.lit("rating:range")))
    if table == "sellers":
        rules.append(F.when(~F.col("bank_code").rlike("^[0-9]{1,5}\\z"), F.lit("bank_code:format")))
    return rules


def check_rows(t: Tables) -> DataFrame:
    """One row per (row, broken rule): table, row_key and rule as 'column:kind'."""
    parts = []
    for table in SNAPSHOT_TABLES:
        df = t[table]
        broken = F.array_compact(F.array(*row_rules(table, df)))
        parts.append(
            df.select(F.lit(table).alias("table"), row_key(table, df).alias("row_key"),
                      F.explode(broken).alias("rule"))
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def _enum_sql(table: str, col: str) -> str:
    values = ", ".join(f"'{v}'" for v in ENUMS[(table, col)])
    return f"{col} NOT IN ({values})"


def _check_rows_sql() -> str:
    from souk.sources.schemas import SCHEMAS

    selects = []
    for table in SNAPSHOT_TABLES:
        cols = [f.name for f in SCHEMAS[table].fields]
        key = "product_id || '|' || category_id" if table == "product_categories" else cols[0]
        conds = [(f"{c} IS NULL", f"{c}:not_null") for c in REQUIRED.get(table, [])]
        conds += [(f"length({c}) > {MAX_LENGTH[c]}", f"{c}:length") for c in cols if c in MAX_LENGTH]
        conds += [(_enum_sql(table, c), f"{c}:enum") for c in cols if (table, c) in ENUMS]
        if table == "reviews":
            conds.append(("rating NOT BETWEEN 1 AND 5", "rating:range"))
        if table == "sellers":
            conds.append(("NOT regexp_full_match(bank_code, '[0-9]{1,5}')", "bank_code:format"))
        for cond, rule in conds:
            selects.append(f"SELECT '{table}' AS \"table\", {key} AS row_key, '{rule}' AS rule FROM {table} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(selects) + "\n)"


CHECK_ROWS_SQL = _check_rows_sql()

# Unique keys: (table, key name, key columns, optional row filter).
UNIQUE_KEYS = [
    *[(t, f"{t}.id", ["id"], None) for t in SNAPSHOT_TABLES if t not in ("seller_wallets", "product_categories")],
    ("seller_wallets", "seller_wallets.seller_id", ["seller_id"], None),
    ("users", "users.email", ["email"], None),
    ("sellers", "sellers.user_id", ["user_id"], None),
    ("categories", "categories.name", ["name"], None),
    ("categories", "categories.slug", ["slug"], None),
    ("products", "products.slug", ["slug"], None),
    ("blog_posts", "blog_posts.slug", ["slug"], None),
    ("checkouts", "checkouts.gateway_reference", ["gateway_reference"], None),
    ("reviews", "reviews.user_id+product_id", ["user_id", "product_id"], None),
    ("product_categories", "product_categories.product_id+category_id", ["product_id", "category_id"], None),
    ("withdrawal_requests", "withdrawal_requests.open_per_seller", ["seller_id"], "status IN ('pending', 'processing')"),
]


def check_unique(t: Tables) -> DataFrame:
    """Key values held by more than one row; a key with a NULL part never clashes."""
    parts = []
    for table, name, cols, cond in UNIQUE_KEYS:
        df = t[table]
        if cond:
            df = df.where(F.expr(cond))
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(counted.select(
            F.lit(table).alias("table"), F.lit(name).alias("key_name"),
            F.concat_ws("|", *[F.col(c) for c in cols]).alias("key_value"), "copies",
        ))
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", '{name}' AS key_name, concat_ws('|', {', '.join(cols)}) AS key_value, "
    f"count(*)::BIGINT AS copies FROM {table} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)}"
    f"{' AND ' + cond if cond else ''} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for table, name, cols, cond in UNIQUE_KEYS
)

# References child.column -> parent.id.
FOREIGN_KEYS = [
    ("sellers", "user_id", "users"), ("categories", "created_by", "users"), ("products", "approved_by", "users"),
    ("blog_posts", "author_id", "users"), ("checkouts", "user_id", "users"), ("reviews", "user_id", "users"),
    ("products", "seller_id", "sellers"), ("order_lines", "seller_id", "sellers"),
    ("seller_wallets", "seller_id", "sellers"), ("withdrawal_requests", "seller_id", "sellers"),
    ("product_categories", "product_id", "products"), ("order_lines", "product_id", "products"),
    ("reviews", "product_id", "products"), ("product_categories", "category_id", "categories"),
    ("order_lines", "checkout_id", "checkouts"),
]


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose non-null parent key matches no parent id.

    References to the same parent table are unioned first, so each parent is
    scanned and shuffled once, in one anti-join, however many tables point at it.
    """
    parts = []
    for parent in dict.fromkeys(p for _, _, p in FOREIGN_KEYS):
        refs = []
        for child, col, target in FOREIGN_KEYS:
            if target != parent:
                continue
            df = t[child]
            refs.append(df.where(F.col(col).isNotNull()).select(
                F.lit(child).alias("table"), F.lit(col).alias("column"), row_key(child, df).alias("row_key"),
                F.col(col).alias("missing_value"),
            ))
        ids = t[parent].select(F.col("id").alias("missing_value"))
        parts.append(reduce(DataFrame.unionByName, refs).join(ids, "missing_value", "left_anti"))
    return reduce(DataFrame.unionByName, parts).select("table", "column", "row_key", "missing_value").distinct()


CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", "
    f"{'product_id || ' + chr(39) + '|' + chr(39) + ' || category_id' if child == 'product_categories' else ('seller_id' if child == 'seller_wallets' else 'id')} AS row_key, "
    f"{col} AS missing_value FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
    for child, col, parent in FOREIGN_KEYS
) + "\n)"


# References that delete their child rows when the parent row is deleted (child.column -> parent.id).
CASCADING = {
    ("sellers", "user_id"), ("seller_wallets", "seller_id"), ("reviews", "product_id"),
    ("product_categories", "product_id"), ("product_categories", "category_id"), ("order_lines", "checkout_id"),
}


def _row_ids(table: str, df: DataFrame):
    return row_key(table, df)


def cascade_delete_rows(t: Tables, table: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to delete for root keys of ``table``, following cascading references, and the refused roots.

    Returns (doomed, refused): doomed has (root, table, row_key) for every
    row that goes with a root key; refused has the roots that must stay
    because a row they would delete is referenced by a non-cascading
    reference from a row that is not deleted with it. Each level is a
    semi-join down the fixed key graph, so nothing is collected. Only the
    tables in the bundle are followed and checked.
    """
    roots = keys.select(F.col("id").alias("root")).distinct()
    level = {table: t[table].join(roots, F.col("id") == F.col("root")).select("root", F.col("id").alias("pid"))}
    doomed = [level[table].select("root", F.lit(table).alias("table"), F.col("pid").alias("row_key"))]
    seen = {table}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for child, col, target in FOREIGN_KEYS:
            if target != parent or (child, col) not in CASCADING or child not in t:
                continue
            df = t[child]
            rows = df.join(level[parent], F.col(col) == F.col("pid")).select(
                "root", _row_ids(child, df).alias("row_key"), *([F.col("id").alias("cid")] if "id" in df.columns else
                                                               [F.lit(None).cast("string").alias("cid")]))
            doomed.append(rows.select("root", F.lit(child).alias("table"), "row_key"))
            if child not in seen and "id" in df.columns and child != "seller_wallets":
                level[child] = rows.where(F.col("cid").isNotNull()).select("root", F.col("cid").alias("pid"))
                seen.add(child)
                frontier.append(child)
    gone = reduce(DataFrame.unionByName, doomed).distinct()
    blocked = []
    for child, col, target in FOREIGN_KEYS:
        if (child, col) in CASCADING or target not in level or child not in t:
            continue
        df = t[child]
        refs = df.where(F.col(col).isNotNull()).select(
            F.col(col).alias("pid"), F.lit(child).alias("ref_table"), _row_ids(child, df).alias("ref_key"))
        hits = refs.join(level[target], "pid").join(
            gone.select("root", F.col("table").alias("ref_table"), F.col("row_key").alias("ref_key")),
            ["root", "ref_table", "ref_key"], "left_anti")
        blocked.append(hits.select("root"))
    refused = reduce(DataFrame.unionByName, blocked).distinct() if blocked else roots.limit(0)
    return gone.join(refused, "root", "left_anti"), refused


def cascade_delete(t: Tables, keys: DataFrame | None = None, table: str = "products") -> Result:
    """Delete keys of ``table`` with their cascading children, refusing keys still referenced elsewhere.

    ``keys`` (column id) names the rows; by default the rejected products.
    The report counts, per product key, the links and reviews removed.
    """
    if keys is None:
        keys = t.products.where(F.col("status") == "rejected").select("id")
    gone, refused = cascade_delete_rows(t, table, keys)
    roots = keys.select(F.col("id").alias("root")).distinct()
    counts = gone.groupBy("root").agg(
        F.count_if(F.col("table") == "product_categories").alias("links_removed"),
        F.count_if(F.col("table") == "reviews").alias("reviews_removed"),
    )
    report = roots.join(refused.withColumn("refused", F.lit(True)), "root", "left").join(counts, "root", "left").select(
        F.col("root").alias(f"{table[:-1] if table.endswith('s') else table}_id"),
        F.col("refused").isNull().alias("deleted"),
        F.coalesce("links_removed", F.lit(0).cast("long")).alias("links_removed"),
        F.coalesce("reviews_removed", F.lit(0).cast("long")).alias("reviews_removed"),
    )
    out = Result("report", report=report)
    for name in sorted({child for child, _, _ in FOREIGN_KEYS} | {table}):
        if name not in t:
            continue
        df = t[name]
        mine = gone.where(F.col("table") == name).select(F.col("row_key").alias("__k")).distinct()
        out[name] = df.join(mine, _row_ids(name, df) == F.col("__k"), "left_anti")
    return out


CASCADE_DELETE_SQL = """
WITH keys AS (SELECT DISTINCT id AS product_id FROM products WHERE status = 'rejected'),
assessed AS (
  SELECT product_id, NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.product_id = keys.product_id) AS deleted FROM keys
)
SELECT product_id, deleted,
       CASE WHEN deleted THEN (SELECT count(*) FROM product_categories pc WHERE pc.product_id = assessed.product_id)
            ELSE 0 END::BIGINT AS links_removed,
       CASE WHEN deleted THEN (SELECT count(*) FROM reviews r WHERE r.product_id = assessed.product_id)
            ELSE 0 END::BIGINT AS reviews_removed
FROM assessed
"""
