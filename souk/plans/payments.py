"""Payment-webhook jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import payments as P
from souk.session import prepare
from souk.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def route_payment_events(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _t(spark, root, "api_requests")
    return P.route_events(log).select("seq", "event_id", "event_type", "route")


def payments_to_orders(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _t(spark, root, "api_requests")
    return P.payments_to_orders(log)


def fulfil_payment_events(spark: SparkSession, root: str) -> DataFrame:
    log, accounts, listings = _t(spark, root, "api_requests", "accounts", "listings")
    return P.fulfil(log, accounts, listings)
