"""Seller analytics jobs over a folder of marketplace tables.

Each function takes a SparkSession and the folder holding the tables, and
returns the job's result as a DataFrame. `as_of` fixes "now" for every measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import analytics as A
from souk.session import prepare
from souk.sources.tables import read_table

REPORT_AS_OF = "2024-12-20 12:00:00"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def sales_facts(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    lines, headers, listings = _t(spark, root, "order_lines", "order_headers", "listings")
    return A.sales_facts(lines, headers, listings, as_of)


def seller_basic_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    listings, headers, lines = _t(spark, root, "listings", "order_headers", "order_lines")
    return A.basic_report(listings, headers, lines, as_of)


def seller_pro_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    accounts, listings, headers, lines, views, categories = _t(
        spark, root, "accounts", "listings", "order_headers", "order_lines", "item_views", "categories"
    )
    return A.pro_report(accounts, listings, headers, lines, views, categories, as_of)


def seller_enterprise_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    accounts, listings, headers, lines = _t(spark, root, "accounts", "listings", "order_headers", "order_lines")
    return A.enterprise_report(accounts, listings, headers, lines, as_of)


def period_sales(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    headers, lines = _t(spark, root, "order_headers", "order_lines")
    return A.period_sales(A.order_facts(lines, headers, as_of), as_of).select(
        "seller_id", "revenue_this_quarter", "revenue_this_month", "revenue_last_month",
        "orders_this_quarter", "units_total",
    )


def active_listings(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = _t(spark, root, "listings")
    return A.active_listings(listings)


def month_over_month(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    headers, lines = _t(spark, root, "order_headers", "order_lines")
    return A.month_over_month(A.period_sales(A.order_facts(lines, headers, as_of), as_of))


def _listing_sales(spark, root, as_of):
    listings, headers, lines = _t(spark, root, "listings", "order_headers", "order_lines")
    facts = A.sales_facts(lines, headers, listings, as_of)
    return listings, facts, A.listing_sales(facts)


def conversion_rate(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    listings, _, sales = _listing_sales(spark, root, as_of)
    (views,) = _t(spark, root, "item_views")
    return A.conversion(A.listing_sellers(listings), sales, views, listings, as_of)


def average_order_value(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    listings, _, sales = _listing_sales(spark, root, as_of)
    return A.average_order_value(A.listing_sellers(listings), sales, as_of)


def monthly_revenue(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    _, _, sales = _listing_sales(spark, root, as_of)
    return A.monthly_revenue(sales, as_of)


def repeat_buyer_rate(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    _, _, sales = _listing_sales(spark, root, as_of)
    return A.repeat_buyer_rate(sales)


def lifetime_value(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    _, _, sales = _listing_sales(spark, root, as_of)
    return A.lifetime_value(sales)


def churn_risk(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    _, _, sales = _listing_sales(spark, root, as_of)
    return A.churn_risk(sales, as_of)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = _t(spark, root, "listings")
    return A.inventory_turnover(listings)


def revenue_forecast(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    listings, _, sales = _listing_sales(spark, root, as_of)
    return A.revenue_forecast(A.listing_sellers(listings), A.monthly_revenue(sales, as_of))


def competitive_position(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    listings, facts, _ = _listing_sales(spark, root, as_of)
    return A.competitive_position(A.listing_sellers(listings), facts, listings, as_of)


def top_category(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    listings, _, sales = _listing_sales(spark, root, as_of)
    (categories,) = _t(spark, root, "categories")
    return A.top_category(A.listing_sellers(listings), sales, categories, as_of)


def primary_category(spark: SparkSession, root: str) -> DataFrame:
    (listings,) = _t(spark, root, "listings")
    return A.primary_category(listings)


def entitled_sellers(spark: SparkSession, root: str, tier: str = "pro") -> DataFrame:
    (accounts,) = _t(spark, root, "accounts")
    return A.entitled(accounts, tier)
