"""Reports on shoppers' steps, companion listings and payouts over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import insights as N
from souk.session import prepare
from souk.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    return N.purchase_funnel(*_t(spark, root, "listings", "item_views", "api_requests", "order_headers", "order_lines"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return N.bought_together(*_t(spark, root, "order_lines", "listings"))


def seller_payouts(spark: SparkSession, root: str) -> DataFrame:
    return N.seller_payouts(*_t(spark, root, "order_headers", "order_lines"))
