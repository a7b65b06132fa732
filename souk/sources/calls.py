"""The API call log: distinct calls, parsed bodies and typed command tables.

Every write to the shop arrives as a row of ``api_calls``. Redelivered calls
are exact copies sharing a ``call_id``; ``seq`` is the total order of arrival.
Readers filter on ``route`` before removing copies, so the route predicate
reaches the Parquet scan, and parse each distinct body once into a VARIANT.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J

# Routes as they are stored in the log.
CART_INIT = "POST /payments/checkout/initialize"
PAYMENT_INIT = "POST /payments/initialize"
GATEWAY_INIT = "GATEWAY transaction.initialize"
GATEWAY_VERIFY = "GATEWAY transaction.verify"
WEBHOOK = "POST /payments/webhook"
CHECKOUT_CANCEL = "DELETE /payments/checkout/:checkoutId"
WITHDRAWAL_REQUEST = "POST /payments/seller/request-withdrawal"
WITHDRAWAL_DECIDE = "POST /payments/admin/decide-withdrawal"
TRANSFER_RESULT = "GATEWAY transfer.result"
REGISTER = "POST /auth/register"
VERIFY_BANK = "POST /auth/verify-bank"
PRODUCT_UPLOAD = "POST /products/upload"
PRODUCT_EDIT = "PUT /products/:id"
PRODUCT_APPROVE = "PATCH /products/approve/:slug"
PRODUCT_DECLINE = "PATCH /products/decline/:slug"
REVIEW_CREATE = "POST /products/review/:productId"
REVIEW_EDIT = "PATCH /products/review/:reviewId"
REVIEW_DELETE = "DELETE /products/review/:reviewId"
BLOG_UPLOAD = "POST /blogs/upload"
BLOG_EDIT = "PUT /blogs/edit/:id"
BLOG_DELETE = "DELETE /blogs/:id"
CATEGORY_CREATE = "POST /category/admin/create"
CATEGORY_REQUEST = "POST /category/seller/request"
CATEGORY_APPROVE = "PATCH /category/admin/approve"
CATEGORY_REJECT = "PATCH /category/admin/reject"
CATEGORY_DEACTIVATE = "DELETE /category/delete"

# Payload fields of each route's command table, read as text so that a bad
# value survives to be rejected with a reason.
PAYLOAD_FIELDS: dict[str, list[str]] = {
    CART_INIT: ["items"],
    PAYMENT_INIT: ["checkoutId"],
    GATEWAY_INIT: ["checkoutId", "reference", "access_code"],
    GATEWAY_VERIFY: ["id", "reference", "status", "currency", "amount", "paid_at", "metadata"],
    WEBHOOK: ["event", "data"],
    CHECKOUT_CANCEL: ["checkoutId"],
    WITHDRAWAL_REQUEST: ["amount"],
    WITHDRAWAL_DECIDE: ["requestId", "decision"],
    TRANSFER_RESULT: ["requestId", "ok", "reference", "transfer_code", "error"],
    REGISTER: ["full_name", "email", "password_hash", "phone", "role", "store_name", "store_description"],
    VERIFY_BANK: ["country", "bank_name", "bank_code", "account_number"],
    PRODUCT_UPLOAD: ["name", "description", "price", "stock_quantity", "how_to_use", "categories", "featured_image"],
    PRODUCT_EDIT: ["id", "name", "description", "price", "stock_quantity", "status", "categories"],
    PRODUCT_APPROVE: ["slug"],
    PRODUCT_DECLINE: ["slug"],
    REVIEW_CREATE: ["productId", "rating", "review"],
    REVIEW_EDIT: ["reviewId", "rating", "review"],
    REVIEW_DELETE: ["reviewId"],
    BLOG_UPLOAD: ["title", "excerpt", "content", "categories", "featured_image"],
    BLOG_EDIT: ["id", "title", "content", "excerpt", "categories", "featured_image"],
    BLOG_DELETE: ["id"],
    CATEGORY_CREATE: ["name", "description"],
    CATEGORY_REQUEST: ["name", "description"],
    CATEGORY_APPROVE: ["name"],
    CATEGORY_REJECT: ["name"],
    CATEGORY_DEACTIVATE: ["names"],
}

# Quarantine reason of a readable call on a route without a command table.
UNKNOWN_ROUTE = "unknown_route"

CALL_COLUMNS = ["call_id", "seq", "received_at", "occurred_at", "actor_id", "route", "body", "signature"]


def distinct_calls(api_calls: DataFrame, *routes: str) -> DataFrame:
    """One row per call on the given routes (all routes when none), with the parsed body as ``v``.

    Copies of a call are exact, so ``distinct`` yields one row per call id;
    it plans as a hash aggregate that combines partially before its
    shuffle, so a call redelivered many times collapses on the map side.
    A log that already has ``v`` is the stored result of an earlier call
    without routes; only its routes are left to choose.
    """
    calls = api_calls
    if routes:
        calls = calls.where(F.col("route").isin(*routes))
    if "v" in api_calls.columns:
        return calls
    return calls.select(*CALL_COLUMNS).distinct().withColumn("v", J.parse_body("body"))


def command_table(api_calls: DataFrame, route: str) -> DataFrame:
    """Typed command table of one route: call columns plus one text column per payload field."""
    calls = distinct_calls(api_calls, route)
    fields = [J.text("v", f"$.{name}").alias(name) for name in PAYLOAD_FIELDS.get(route, [])]
    return calls.where(J.is_object("v")).select("call_id", "seq", "received_at", "actor_id", *fields)


def command_table_name(route: str) -> str:
    """Folder name of a route's command table, e.g. ``patch_category_admin_approve``."""
    return re.sub("[^a-z0-9]+", "_", route.lower()).strip("_")


def quarantine(api_calls: DataFrame) -> DataFrame:
    """Distinct calls that no command table holds, with the reason: a body that isn't a JSON object, or the route."""
    calls = distinct_calls(api_calls)
    known = F.coalesce(F.col("route").isin(*PAYLOAD_FIELDS), F.lit(False))
    reason = (
        F.when(F.col("body").isNull(), "missing_body")
        .when(F.col("v").isNull(), "unparsable_json")
        .when(~J.is_object("v"), "not_an_object")
        .otherwise(UNKNOWN_ROUTE)
    )
    return calls.where(~J.is_object("v") | ~known).select("call_id", "seq", "route", reason.alias("reason"), "body")


def call_log_summary(api_calls: DataFrame) -> DataFrame:
    """Per route: distinct calls, redelivered copies and calls with a malformed body.

    Rows are first counted per (route, call_id), so each body is parsed once
    per call and a heavily redelivered call never reaches one task whole.
    """
    per_call = api_calls.groupBy("route", "call_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("body").alias("body")
    )
    malformed = (~J.is_object(J.parse_body("body"))).cast("long")
    return per_call.groupBy("route").agg(
        F.count(F.lit(1)).alias("calls"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.sum(malformed).alias("malformed"),
    )


CALL_LOG_SUMMARY_SQL = """
WITH per_call AS (
  SELECT route, call_id, count(*) AS n, any_value(body) AS body
  FROM api_calls GROUP BY route, call_id
)
SELECT route,
       count(*)::BIGINT AS calls,
       (sum(n) - count(*))::BIGINT AS copies,
       sum(CASE WHEN body IS NOT NULL AND json_valid(body)
                 AND json_type(body::JSON) = 'OBJECT' THEN 0 ELSE 1 END)::BIGINT AS malformed
FROM per_call GROUP BY route
"""
