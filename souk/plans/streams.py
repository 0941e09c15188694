"""Jobs that run as streams over a table folder, and the report exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.operators import analytics as A
from souk.operators.accounts import SUBSCRIPTION_COLUMNS
from souk.session import prepare, work_dir
from souk.sources.publishing import published_tables
from souk.sources.tables import export_json, read_table
from souk.streaming import jobs as S

REPORT_AS_OF = "2024-12-20 12:00:00"


def route_payment_events_streamed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Webhook routing run as a stream over the log until it is caught up; the rows written."""
    prepare(spark)
    base = target or work_dir(spark, "webhook-routes")
    S.route_payment_events_stream(spark, root, os.path.join(base, "out"), os.path.join(base, "checkpoint")) \
        .awaitTermination()
    return spark.read.parquet(os.path.join(base, "out"))


def replay_subscriptions_streamed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Subscription changes run as streams until they are caught up; the accounts they lead to."""
    prepare(spark)
    base = target or work_dir(spark, "subscriptions")
    requests, accounts = os.path.join(base, "requests"), os.path.join(base, "tables")
    S.subscription_request_stream(spark, root, requests, os.path.join(base, "request-checkpoint")).awaitTermination()
    S.subscription_stream(spark, root, requests, accounts, os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(published_tables(spark, accounts)["accounts"]).select("user_id", *SUBSCRIPTION_COLUMNS)


def log_item_views_streamed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    prepare(spark)
    base = target or work_dir(spark, "item-views")
    S.item_view_stream(spark, root, os.path.join(base, "out"), os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(base, "out"))


def refresh_seller_reports(spark: SparkSession, root: str, target: str | None = None,
                           as_of: str = REPORT_AS_OF) -> DataFrame:
    """Rebuild the report tables from the order and view streams; returns the refreshed basic report."""
    prepare(spark)
    base = target or work_dir(spark, "seller-reports")
    S.refresh_reports(spark, root, os.path.join(base, "tables"), os.path.join(base, "checkpoint"), as_of) \
        .awaitTermination()
    return spark.read.parquet(published_tables(spark, os.path.join(base, "tables"))["basic"])


def export_reports_json(spark: SparkSession, root: str, target: str | None = None,
                        as_of: str = REPORT_AS_OF) -> DataFrame:
    """Write the pro report as JSON lines (nested months, explicit nulls) and read it back."""
    prepare(spark)
    t = {n: read_table(spark, root, n) for n in
         ("accounts", "listings", "order_headers", "order_lines", "item_views", "categories")}
    report = A.pro_report(t["accounts"], t["listings"], t["order_headers"], t["order_lines"],
                          t["item_views"], t["categories"], as_of)
    path = export_json(report, os.path.join(target or work_dir(spark, "report-json"), "pro"))
    return spark.read.schema(report.schema).json(path)
