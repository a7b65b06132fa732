"""Follow-up reports on money and baskets: unsettled payments, seller statements, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators import settlement as M
from souk.sources.tables import Tables

BALANCE = "decimal(22,2)"
RELATED_PRODUCTS = 10
# Order lines per task when the products of a basket are paired.
PAIRED_LINES = 100_000


def unsettled_payments(t: Tables) -> DataFrame:
    """Successful gateway payments that settled no order, with the reason, to be refunded or booked by hand.

    Records that share checkout and reference report one payment. It counts as
    settled when any of them was accepted or when its checkout is stored as
    paid under that reference.
    """
    outcomes = M.match_payments(t).select("call_id", "outcome")
    records = M.screen_payments(t.api_calls).where("outcome = 'passed'").drop("outcome").join(outcomes, "call_id")
    payments = records.groupBy("checkout_id", "reference").agg(
        F.count("*").alias("records"), F.max_by(F.struct("amount", "outcome"), "seq").alias("last"),
        F.max(F.col("outcome") == "accepted").alias("accepted"))
    checkouts = t.checkouts.select(
        F.col("id").alias("checkout_id"), "user_id", F.col("gateway_reference").alias("stored"),
        (F.col("payment_status") == "paid").alias("paid"))
    settled = F.col("accepted") | F.coalesce(F.col("paid") & (F.col("stored") == F.col("reference")), F.lit(False))
    return payments.join(checkouts, "checkout_id", "left").where(~settled).select(
        "checkout_id", "reference", "user_id", "records",
        (F.col("last.amount").cast("decimal(20,0)") / 100).cast(BALANCE).alias("amount"),
        F.col("last.outcome").alias("reason"))


def seller_statements(t: Tables) -> DataFrame:
    """Monthly sales, commission and withdrawals per seller, with the balance before and after.

    Postings without a time form a month of their own before all others. The
    ledger is summed per seller and month first, so the running balance only
    sees one row a month.
    """
    def of(source: str):
        amount = F.when(F.col("source_type") == source, F.col("amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(BALANCE)

    months = M.ledger_entries(t).groupBy(
        "seller_id", F.trunc("created_at", "month").alias("month")).agg(
        of("seller_sale").alias("sales"), of("commission").alias("commission"), of("withdrawal").alias("withdrawals"))
    change = F.col("sales") - F.col("withdrawals")
    so_far = Window.partitionBy("seller_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(change).over(so_far)
    return months.select("seller_id", "month", "sales", "commission", "withdrawals",
                         (closing - change).cast(BALANCE).alias("opening_balance"),
                         closing.cast(BALANCE).alias("closing_balance"))


def bought_together(t: Tables, limit: int = RELATED_PRODUCTS) -> DataFrame:
    """For every product, the products most often bought in the same paid checkout.

    Each pair is counted once, in one order, and summed inside each task before
    it is shuffled; ranking then sees both orders. Lines are dealt out to tasks
    by their number, as a task that pairs them holds far more than it reads.
    """
    paid = t.checkouts.where("payment_status = 'paid'").select(F.col("id").alias("checkout_id"))
    tasks = max(int(t.order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-t.order_lines.count() // PAIRED_LINES))
    lines = t.order_lines.select("checkout_id", "product_id").repartition(tasks, "checkout_id")
    baskets = lines.join(paid, "checkout_id", "left_semi").distinct()
    other = baskets.withColumnRenamed("product_id", "related_id")
    pairs = baskets.join(other, "checkout_id").where("product_id < related_id").groupBy(
        "product_id", "related_id").agg(F.count("*").alias("together"))
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "related_id", "together"),
        F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"), "together"),
    )).alias("pair")).select("pair.*")
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "related_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("product_id", "rank", "related_id", "together")


SELLER_STATEMENTS_SQL = "WITH ledger AS (" + M.LEDGER_ENTRIES_SQL + """), months AS (
  SELECT seller_id, date_trunc('month', created_at)::DATE AS month,
         coalesce(sum(amount) FILTER (source_type = 'seller_sale'), 0)::DECIMAL(22,2) AS sales,
         coalesce(sum(amount) FILTER (source_type = 'commission'), 0)::DECIMAL(22,2) AS commission,
         coalesce(sum(amount) FILTER (source_type = 'withdrawal'), 0)::DECIMAL(22,2) AS withdrawals
  FROM ledger GROUP BY 1, 2
), closed AS (
  SELECT *, sum(sales - withdrawals) OVER (PARTITION BY seller_id ORDER BY month NULLS FIRST) AS closing FROM months
)
SELECT seller_id, month, sales, commission, withdrawals, (closing - sales + withdrawals)::DECIMAL(22,2), closing::DECIMAL(22,2)
FROM closed
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT o.checkout_id, o.product_id FROM order_lines o JOIN checkouts c ON c.id = o.checkout_id
  WHERE c.payment_status = 'paid'
), ranked AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS together,
         row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
  FROM baskets a JOIN baskets b ON a.checkout_id = b.checkout_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT product_id, rank::INTEGER, related_id, together::BIGINT FROM ranked WHERE rank <= 10
"""
