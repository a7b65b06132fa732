"""Declared schemas of the marketplace snapshot tables and the call log.

Tables are read with these schemas and never inferred. Money is
``decimal(12,2)``; ``timestamp_ntz`` columns hold UTC wall time and
``timestamp`` columns are instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S = StringType()
MONEY = DecimalType(12, 2)
RATE = DecimalType(5, 2)
NTZ = TimestampNTZType()
TZ = TimestampType()
IMAGE = StructType([StructField("url", S), StructField("public_id", S)])


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "categories": _schema(
        ("id", S), ("name", S), ("slug", S), ("description", S), ("status", S),
        ("created_by", S), ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "users": _schema(
        ("id", S), ("full_name", S), ("email", S), ("password_hash", S), ("phone", S),
        ("role", S), ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "sellers": _schema(
        ("id", S), ("user_id", S), ("store_name", S), ("store_description", S),
        ("bank_name", S), ("account_name", S), ("account_number", S),
        ("gateway_recipient_code", S), ("is_verified", BooleanType()),
        ("created_at", NTZ), ("updated_at", NTZ), ("bank_code", S), ("commission_rate", RATE),
    ),
    "seller_wallets": _schema(
        ("seller_id", S), ("lifetime_sales", MONEY), ("lifetime_commissions", MONEY),
        ("available_balance", MONEY), ("pending_balance", MONEY), ("updated_at", NTZ),
        ("reserved_balance", MONEY),
    ),
    "products": _schema(
        ("id", S), ("seller_id", S), ("name", S), ("slug", S), ("description", S),
        ("price", MONEY), ("stock_quantity", IntegerType()), ("featured_image", IMAGE),
        ("how_to_use", S), ("status", S), ("approved_by", S), ("approved_at", NTZ),
        ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "product_categories": _schema(("product_id", S), ("category_id", S)),
    "blog_posts": _schema(
        ("id", S), ("author_id", S), ("title", S), ("slug", S), ("excerpt", S),
        ("content", S), ("featured_image", IMAGE), ("status", S), ("published_at", NTZ),
        ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "checkouts": _schema(
        ("id", S), ("user_id", S), ("total_amount", MONEY), ("payment_status", S),
        ("order_status", S), ("gateway_reference", S), ("created_at", NTZ), ("updated_at", NTZ),
        ("gateway_access_code", S), ("payment_initialized_at", TZ), ("payment_verified_at", TZ),
    ),
    "order_lines": _schema(
        ("id", S), ("checkout_id", S), ("product_id", S), ("seller_id", S),
        ("quantity", IntegerType()), ("unit_price", MONEY), ("subtotal", MONEY),
        ("commission_amount", MONEY), ("seller_earning", MONEY), ("created_at", NTZ),
    ),
    "reviews": _schema(
        ("id", S), ("user_id", S), ("product_id", S), ("rating", IntegerType()),
        ("review", S), ("created_at", NTZ), ("updated_at", TZ),
    ),
    "withdrawal_requests": _schema(
        ("id", S), ("seller_id", S), ("amount", MONEY), ("status", S), ("created_at", NTZ),
        ("approved_at", NTZ), ("processed_at", TZ), ("failure_reason", S),
        ("gateway_reference", S), ("gateway_transfer_code", S),
    ),
    "blog_categories": _schema(("blog_id", S), ("category_id", S)),
    "account_resolutions": _schema(
        ("call_id", S), ("resolved_at", TZ), ("bank_code", S), ("account_number", S), ("account_name", S),
        ("gateway_recipient_code", S), ("error", S),
    ),
    "api_calls": _schema(
        ("call_id", S), ("seq", LongType()), ("received_at", TZ), ("occurred_at", TZ),
        ("actor_id", S), ("route", S), ("body", S), ("signature", S),
    ),
}

SNAPSHOT_TABLES = [
    "categories", "users", "sellers", "seller_wallets", "products", "product_categories",
    "blog_posts", "checkouts", "order_lines", "reviews", "withdrawal_requests",
]
ALL_TABLES = SNAPSHOT_TABLES + ["api_calls"]

# Columns the snapshot promises are never NULL, per table.
REQUIRED = {
    "categories": ["id", "name", "slug"],
    "users": ["id", "full_name", "email", "password_hash", "role"],
    "sellers": ["id", "user_id", "store_name"],
    "seller_wallets": ["seller_id"],
    "products": ["id", "seller_id", "name", "slug", "price"],
    "product_categories": ["product_id", "category_id"],
    "blog_posts": ["id", "author_id", "title", "slug", "content"],
    "checkouts": ["id", "user_id", "total_amount"],
    "order_lines": [
        "id", "checkout_id", "product_id", "seller_id", "quantity", "unit_price",
        "subtotal", "commission_amount", "seller_earning",
    ],
    "reviews": ["id", "user_id", "product_id", "rating"],
    "withdrawal_requests": ["id", "seller_id", "amount"],
}
