"""Catalog jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import catalog as C
from souk.session import prepare
from souk.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def catalog_with_sellers(spark: SparkSession, root: str) -> DataFrame:
    listings, accounts = _t(spark, root, "listings", "accounts")
    return C.catalog_with_sellers(listings, accounts)


def item_details(spark: SparkSession, root: str) -> DataFrame:
    return C.item_details(*_t(spark, root, "listings", "listing_tags", "tags", "reviews"))


def recommend_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    log, listings, listing_tags, tags, categories = _t(
        spark, root, "api_requests", "listings", "listing_tags", "tags", "categories"
    )
    return C.recommend(C.recommendation_requests(log), listings, listing_tags, tags, categories, k)


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_names(*_t(spark, root, "listings"))


def seller_items(spark: SparkSession, root: str) -> DataFrame:
    return C.seller_items(*_t(spark, root, "listings", "accounts"))


def item_reviews(spark: SparkSession, root: str) -> DataFrame:
    return C.item_reviews(*_t(spark, root, "reviews", "listings"))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return C.order_history(*_t(spark, root, "order_headers"))


def saved_items(spark: SparkSession, root: str) -> DataFrame:
    return C.saved_items(*_t(spark, root, "accounts"))


def lookup_path_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.lookup_path_ids(*_t(spark, root, "api_requests", "listings", "order_headers"))


def log_item_views(spark: SparkSession, root: str) -> DataFrame:
    return C.log_item_views(*_t(spark, root, "item_views", "listings"))
