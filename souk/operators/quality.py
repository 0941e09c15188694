"""Data-quality checks against the source's declared constraints.

Each rule is a filter, a grouped duplicate count or an anti join against the
parent table, and all findings are one union:
(table_name, row_key, rule, column_name). No rows means the tables are clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.sources.schemas import NOT_NULL
from souk.functions.tiers import TIERS

# Maximum lengths declared by the source (VARCHAR(n)).
MAX_LENGTH = {
    "order_headers": {
        "document_currency_code": 3, "pricing_currency_code": 3, "tax_currency_code": 3,
        "requested_invoice_currency_code": 3, "destination_country_code": 3, "status": 50,
        "order_name": 255, "payment_method_code": 255,
    },
    "accounts": {"subscription_tier": 20, "user_name": 255, "email": 255},
    "vouchers": {"code": 50},
    "listings": {"item_name": 255},
    "reviews": {"user_name": 255},
}

# Columns that must be unique, per table; tuples are composite keys.
UNIQUE = {
    "accounts": ["user_id", "email"],
    "categories": ["category_id", "category_name"],
    "tags": ["tag_id", "tag_name"],
    "listings": ["item_id"],
    "listing_tags": [("tag_id", "item_id")],
    "order_headers": ["order_id"],
    "order_lines": ["line_id", ("order_id", "item_id")],
    "vouchers": ["voucher_id", "code"],
    "reviews": ["review_id"],
    "item_views": ["view_id"],
    "refresh_tokens": ["token_id", "token_hash"],
}

# Foreign keys: (table, column) -> (parent table, parent column).
FOREIGN_KEYS = [
    ("listings", "seller_id", "accounts", "user_id"),
    ("listings", "category_id", "categories", "category_id"),
    ("listing_tags", "tag_id", "tags", "tag_id"),
    ("listing_tags", "item_id", "listings", "item_id"),
    ("order_headers", "buyer_id", "accounts", "user_id"),
    ("order_headers", "seller_id", "accounts", "user_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "item_id", "listings", "item_id"),
    ("reviews", "user_id", "accounts", "user_id"),
    ("reviews", "item_id", "listings", "item_id"),
    ("reviews", "user_name", "accounts", "user_name"),
    ("item_views", "item_id", "listings", "item_id"),
    ("item_views", "viewer_id", "accounts", "user_id"),
    ("refresh_tokens", "user_id", "accounts", "user_id"),
]


def row_key(table: str, df: DataFrame) -> Column:
    if table == "listing_tags":
        return F.concat_ws("|", F.col("tag_id"), F.col("item_id"))
    return F.col(df.columns[0]).cast("string")


def _finding(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """Findings from rows that carry their `_row_key` (fixed before any join reorders columns)."""
    return df.select(
        F.lit(table).alias("table_name"), F.col("_row_key").alias("row_key"),
        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
    )


def _checks(tables: dict[str, DataFrame]) -> list[tuple[str, str, Column]]:
    c = F.col
    out = [
        ("listings", "price", c("price") < 0),
        ("listings", "quantity_available", c("quantity_available") < 0),
        ("vouchers", "discount_percent", (c("discount_percent") <= 0) | (c("discount_percent") > 100)),
        ("reviews", "rating", (c("rating") < 0) | (c("rating") > 5)),
        ("order_headers", "buyer_id", c("buyer_id") == c("seller_id")),
        ("accounts", "subscription_tier", c("subscription_tier").isNotNull() & ~c("subscription_tier").isin(TIERS)),
    ]
    return [(t, col, cond) for t, col, cond in out if t in tables]


def _row_rules(tables: dict[str, DataFrame]) -> dict[str, list[tuple[str, str, Column]]]:
    """Per table: (rule, column, violated) for every rule judged on a row alone."""
    rules: dict[str, list[tuple[str, str, Column]]] = {t: [] for t in tables}
    for table, cols in NOT_NULL.items():
        if table in tables:
            rules[table] += [("not_null", col, F.col(col).isNull()) for col in cols]
    for table, col, cond in _checks(tables):
        rules[table].append(("check", col, F.coalesce(cond, F.lit(False))))
    for table, limits in MAX_LENGTH.items():
        if table in tables:
            rules[table] += [("length", col, F.coalesce(F.length(col) > n, F.lit(False))) for col, n in limits.items()]
    return rules


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    tables = {t: df.withColumn("_row_key", row_key(t, df)) for t, df in tables.items()}
    parts: list[DataFrame] = []
    # Row-level rules: one pass per table, each row yielding its list of broken rules.
    for table, rules in _row_rules(tables).items():
        if not rules:
            continue
        df = tables[table]
        broken = F.filter(
            F.array(*[F.when(cond, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name")))
                      for r, c, cond in rules]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.select("_row_key", F.explode(broken).alias("b")).select(
                F.lit(table).alias("table_name"), F.col("_row_key").alias("row_key"), "b.rule", "b.column_name"
            )
        )
    for table, keys in UNIQUE.items():
        if table not in tables:
            continue
        df = tables[table]
        for key in keys:
            cols = list(key) if isinstance(key, tuple) else [key]
            present = df
            for k in cols:
                present = present.filter(F.col(k).isNotNull())
            dups = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
            parts.append(_finding(present.join(dups, cols, "left_semi"), table, "unique", "|".join(cols)))
    for table, col, parent, pcol in FOREIGN_KEYS:
        if table in tables and parent in tables:
            df = tables[table]
            keys = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).distinct()
            orphans = df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
            parts.append(_finding(orphans, table, "fk", col))
    return reduce(DataFrame.unionByName, parts).distinct()
