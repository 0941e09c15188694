"""Listing jobs over the tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import listings as L
from souk.session import prepare
from souk.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    return L.validate_listings(*_t(spark, root, "api_requests"))


def ingest_listing_requests(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _t(spark, root, "api_requests")
    return L.ingest_listings(log).select(
        "request_id", "item_id", "seller_id", "item_name", "price", "quantity_available", "created_at",
        "category_name", "tags",
    )


def extend_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return L.extend_vocabulary(*_t(spark, root, "api_requests", "categories", "tags"))


def apply_tag_requests(spark: SparkSession, root: str) -> DataFrame:
    return L.apply_tag_requests(*_t(spark, root, "api_requests", "listings", "listing_tags", "tags"))


def apply_item_patches(spark: SparkSession, root: str) -> DataFrame:
    return L.apply_item_patches(*_t(spark, root, "api_requests", "listings", "categories"))


def publish_drafts(spark: SparkSession, root: str) -> DataFrame:
    return L.publish_drafts(*_t(spark, root, "api_requests", "categories", "tags"))


def screen_images(spark: SparkSession, root: str) -> DataFrame:
    return L.screen_images(*_t(spark, root, "api_requests"))
