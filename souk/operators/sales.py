"""Reports on paid orders: amounts that don't add up, sales per category, returning buyers and recommendations.

An order is paid when its checkout's payment status is exactly ``paid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.bookkeeping import BOUGHT_TOGETHER_SQL, bought_together
from souk.sources.tables import Tables

TOTAL = "decimal(22,2)"
RECOMMENDATIONS = 10


def audit_checkouts(t: Tables) -> DataFrame:
    """Checkouts whose stored amounts disagree with their lines, with every reason that applies.

    Lines are summed per checkout before the join, so it sees one row a
    checkout on either side. Lines without a checkout are reported too.
    """
    parts = F.col("commission_amount") + F.col("seller_earning")
    lines = t.order_lines.groupBy("checkout_id").agg(
        F.sum("subtotal").alias("subtotals"), F.sum(parts - F.col("subtotal")).alias("gap"),
        F.max(F.col("subtotal") != F.col("quantity") * F.col("unit_price")).alias("line_off"),
        F.max(parts != F.col("subtotal")).alias("split_off"), F.lit(True).alias("has_lines"))
    headers = t.checkouts.select(F.col("id").alias("checkout_id"), "payment_status", "total_amount",
                                 "payment_verified_at", F.lit(True).alias("exists"))
    paid = F.col("payment_status") == "paid"
    reasons = [
        (F.col("exists").isNull(), "no_checkout"),
        (F.col("total_amount") != F.col("subtotals"), "total"),
        (F.col("line_off"), "line_amount"),
        (F.col("split_off"), "split"),
        (paid & F.col("has_lines").isNull(), "no_lines"),
        (paid & F.col("payment_verified_at").isNull(), "not_verified"),
    ]
    found = F.array_compact(F.array(*[F.when(condition, F.lit(reason)) for condition, reason in reasons]))
    return headers.join(lines, "checkout_id", "full").select(
        "checkout_id", "payment_status", "total_amount",
        F.coalesce("subtotals", F.lit(0)).cast(TOTAL).alias("lines_total"),
        F.coalesce("gap", F.lit(0)).cast(TOTAL).alias("split_gap"), found.alias("reasons"),
    ).where(F.size("reasons") > 0)


def buyer_cohorts(t: Tables) -> DataFrame:
    """How many buyers of each first-purchase month buy again in later months, and what they spend.

    Purchases are summed per buyer and month first: the window that finds a
    buyer's first month then sees at most one row a month, however much they buy.
    """
    purchases = t.checkouts.where("payment_status = 'paid' AND created_at IS NOT NULL")
    months = purchases.groupBy("user_id", F.trunc("created_at", "month").alias("month")).agg(
        F.sum("total_amount").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counted = months.withColumn("cohort", cohort).groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("buyers"), F.sum("spent").cast(TOTAL).alias("spent"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counted.select("cohort", "months_since", size.alias("cohort_size"), "buyers", "spent")


def category_sales(t: Tables) -> DataFrame:
    """Monthly lines, units, sales, commission and distinct buyers of every category.

    A line counts in full in each category of its product; products without
    one count under NULL. Lines are summed per product and buyer before they
    meet the categories, and per category and buyer before buyers are counted.
    """
    paid = t.checkouts.where("payment_status = 'paid'").select(F.col("id").alias("checkout_id"), "user_id")
    sums = ["lines", "units", "sales", "commission"]
    sold = t.order_lines.join(paid, "checkout_id").groupBy(
        F.trunc("created_at", "month").alias("month"), "product_id", "user_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("subtotal").alias("sales"),
        F.sum("commission_amount").alias("commission"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    links = t.product_categories.join(categories, "category_id").distinct()
    keys = ["month", "category_id", "category_name"]
    per_buyer = sold.join(links, "product_id", "left").groupBy(*keys, "user_id").agg(*[F.sum(c).alias(c) for c in sums])
    return per_buyer.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("sales").cast(TOTAL).alias("sales"),
        F.sum("commission").cast(TOTAL).alias("commission"), F.count("user_id").alias("buyers"))


def recommend_products(t: Tables, limit: int = RECOMMENDATIONS) -> DataFrame:
    """For every buyer, the available products most often bought together with what they own.

    Unavailable products leave before purchases are joined. Each purchase then
    meets at most as many rows as :func:`bought_together` keeps a product.
    """
    paid = t.checkouts.where("payment_status = 'paid'").select(F.col("id").alias("checkout_id"), "user_id")
    owned = t.order_lines.select("checkout_id", "product_id").join(paid, "checkout_id").select(
        "user_id", "product_id").distinct()
    available = t.products.where("status = 'approved' AND stock_quantity > 0").select(F.col("id").alias("related_id"))
    related = bought_together(t).join(available, "related_id", "left_semi")
    scores = owned.join(related, "product_id").groupBy("user_id", F.col("related_id").alias("product_id")).agg(
        F.sum("together").alias("score")).join(owned, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("user_id", "rank", "product_id", "score")


AUDIT_CHECKOUTS_SQL = """
WITH lines AS (
  SELECT checkout_id, sum(subtotal) AS subtotals, sum(commission_amount + seller_earning - subtotal) AS gap,
         bool_or(subtotal <> quantity * unit_price) AS line_off,
         bool_or(commission_amount + seller_earning <> subtotal) AS split_off
  FROM order_lines GROUP BY 1
), judged AS (
  SELECT coalesce(c.id, l.checkout_id) AS checkout_id, c.payment_status, c.total_amount,
         coalesce(l.subtotals, 0)::DECIMAL(22,2) AS lines_total, coalesce(l.gap, 0)::DECIMAL(22,2) AS split_gap,
         list_filter([
           CASE WHEN c.id IS NULL THEN 'no_checkout' END,
           CASE WHEN c.total_amount <> l.subtotals THEN 'total' END,
           CASE WHEN l.line_off THEN 'line_amount' END,
           CASE WHEN l.split_off THEN 'split' END,
           CASE WHEN c.payment_status = 'paid' AND l.checkout_id IS NULL THEN 'no_lines' END,
           CASE WHEN c.payment_status = 'paid' AND c.payment_verified_at IS NULL THEN 'not_verified' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM checkouts c FULL JOIN lines l ON l.checkout_id = c.id
)
SELECT * FROM judged WHERE len(reasons) > 0
"""

BUYER_COHORTS_SQL = """
WITH purchases AS (
  SELECT user_id, date_trunc('month', created_at)::DATE AS month, total_amount,
         min(date_trunc('month', created_at)::DATE) OVER (PARTITION BY user_id) AS cohort
  FROM checkouts WHERE payment_status = 'paid' AND created_at IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, any_value(cohort_size)::BIGINT AS cohort_size,
       count(DISTINCT user_id)::BIGINT AS buyers, sum(total_amount)::DECIMAL(22,2) AS spent
FROM purchases JOIN sizes USING (cohort) GROUP BY 1, 2
"""

CATEGORY_SALES_SQL = """
WITH links AS (
  SELECT DISTINCT pc.product_id, c.id, c.name FROM product_categories pc JOIN categories c ON c.id = pc.category_id
)
SELECT date_trunc('month', o.created_at)::DATE AS month, l.id AS category_id, l.name AS category_name,
       count(*)::BIGINT AS lines, sum(o.quantity)::BIGINT AS units, sum(o.subtotal)::DECIMAL(22,2) AS sales,
       sum(o.commission_amount)::DECIMAL(22,2) AS commission, count(DISTINCT c.user_id)::BIGINT AS buyers
FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id AND c.payment_status = 'paid'
LEFT JOIN links l ON l.product_id = o.product_id
GROUP BY 1, 2, 3
"""

RECOMMEND_PRODUCTS_SQL = "WITH related(product_id, rank, related_id, together) AS (" + BOUGHT_TOGETHER_SQL + """), owned AS (
  SELECT DISTINCT c.user_id, o.product_id FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id
  WHERE c.payment_status = 'paid'
), scores AS (
  SELECT o.user_id, r.related_id AS product_id, sum(r.together) AS score
  FROM owned o JOIN related r ON r.product_id = o.product_id
  JOIN products p ON p.id = r.related_id AND p.status = 'approved' AND p.stock_quantity > 0
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.user_id = o.user_id AND x.product_id = r.related_id)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM scores
)
SELECT user_id, rank::INTEGER AS rank, product_id, score::BIGINT AS score FROM ranked WHERE rank <= 10
"""
