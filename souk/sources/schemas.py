"""Declared schemas of the marketplace tables.

Storage is fixed by one DDL, so every table is read with an explicit schema and
never inferred. Money is DECIMAL(18,6); timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, I, L, B = (
    T.StringType(),
    T.TimestampType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("user_id", S), ("user_name", S), ("biography", S), ("email", S), ("two_factor", B),
        ("created_at", TS), ("subscription_tier", S), ("billing_customer_id", S),
        ("billing_subscription_id", S), ("saved", T.ArrayType(S)),
    ),
    "categories": _schema(("category_id", S), ("category_name", S)),
    "tags": _schema(("tag_id", S), ("tag_name", S)),
    "listings": _schema(
        ("item_id", S), ("seller_id", S), ("item_name", S), ("description", S), ("price", MONEY),
        ("quantity_available", I), ("image_url", S), ("created_at", TS), ("last_updated", TS),
        ("category_id", S),
    ),
    "listing_tags": _schema(("tag_id", S), ("item_id", S)),
    "order_headers": _schema(
        ("order_id", S), ("order_name", S), ("buyer_id", S), ("seller_id", S), ("issue_date", D),
        ("document_currency_code", S), ("pricing_currency_code", S), ("tax_currency_code", S),
        ("requested_invoice_currency_code", S), ("total_order_item_cost", MONEY),
        ("accounting_cost", MONEY), ("total_tax_cost", MONEY), ("payment_method_cost", MONEY),
        ("total_cost", MONEY), ("payment_method_code", S), ("destination_country_code", S),
        ("status", S), ("ubl_xml_content", S), ("created_at", TS), ("items_subtotal", MONEY),
        ("buyer_processing_fee", MONEY), ("platform_fee", MONEY), ("seller_payout", MONEY),
        ("seller_tier_at_sale", S),
    ),
    "order_lines": _schema(
        ("line_id", S), ("order_id", S), ("item_id", S), ("quantity", I),
        ("tax_percent_per", MONEY), ("tax_percent_total", MONEY), ("price_at_purchase", MONEY),
    ),
    "vouchers": _schema(
        ("voucher_id", S), ("code", S), ("discount_percent", MONEY), ("expires_at", TS),
        ("usage_limit", I), ("times_used", I), ("created_at", TS),
    ),
    "reviews": _schema(
        ("review_id", S), ("user_id", S), ("item_id", S), ("review", S), ("review_date", D),
        ("rating", T.ShortType()), ("user_name", S),
    ),
    "item_views": _schema(
        ("view_id", S), ("item_id", S), ("viewer_id", S), ("viewed_at", TS), ("ip_hash", S),
        ("session_id", S),
    ),
    "refresh_tokens": _schema(
        ("token_id", S), ("user_id", S), ("token_hash", S), ("expires", D), ("revoked", B),
        ("device_info", S), ("created", D), ("session_id", S),
    ),
    "api_requests": _schema(
        ("request_id", S), ("seq", L), ("ts", TS), ("logged_at", TS), ("user_id", S),
        ("method", S), ("route", S), ("path_id", S), ("body", S),
    ),
}

# Columns the source declares NOT NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "accounts": ["user_id", "email", "saved"],
    "categories": ["category_id", "category_name"],
    "tags": ["tag_id", "tag_name"],
    "listings": ["item_id", "item_name", "price", "quantity_available"],
    "listing_tags": ["tag_id", "item_id"],
    "order_headers": ["order_id", "issue_date"],
    "order_lines": ["line_id", "quantity", "tax_percent_per", "tax_percent_total", "price_at_purchase"],
    "vouchers": ["voucher_id", "code", "discount_percent"],
    "reviews": ["review_id", "user_id", "item_id", "review", "review_date", "rating", "user_name"],
    "item_views": ["view_id", "item_id", "viewed_at"],
    "refresh_tokens": ["token_id", "user_id", "token_hash", "expires", "revoked", "created", "session_id"],
}

MARKETPLACE_TABLES = list(SCHEMAS)

# What other services send; not part of the marketplace's own database.
SCHEMAS |= {
    "draft_texts": _schema(("request_id", S), ("extraction", S), ("enrichment", S)),
    "price_quotes": _schema(("request_id", S), ("price_low", T.DoubleType()), ("price_high", T.DoubleType())),
}
