"""Access to the raw API request log.

The log has dirt: the shipper replays rows exactly (same seq) and clients retry
a request (same request_id, later seq). Jobs read it through these helpers:
one row per distinct seq, or one row per request_id taken from its lowest seq.
Route and method filters are plain column predicates, so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J

LOG_COLUMNS = ["request_id", "seq", "ts", "logged_at", "user_id", "method", "route", "path_id", "body"]


def for_route(log: DataFrame, route: str | list[str], method: str | list[str] | None = None) -> DataFrame:
    routes = [route] if isinstance(route, str) else route
    cond = F.col("route").isin(routes)
    if method is not None:
        methods = [method] if isinstance(method, str) else method
        cond = cond & F.col("method").isin(methods)
    return log.filter(cond)


def distinct_seq(log: DataFrame) -> DataFrame:
    """One row per distinct seq: exact replays collapse (they are equal rows)."""
    return log.dropDuplicates(["seq"])


def first_per_request(log: DataFrame) -> DataFrame:
    """One row per request_id, the one with the lowest seq.

    min_by is an ordinary aggregate with a map-side partial phase, so a
    request_id that is retried very often is reduced before the shuffle.
    """
    cols = [c for c in log.columns if c != "request_id"]
    first = log.groupBy("request_id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r"))
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def requests(
    log: DataFrame, route: str | list[str], method: str | list[str] | None = None
) -> DataFrame:
    """First row per request_id for a route, with the body parsed as `v` (VARIANT)."""
    return first_per_request(for_route(log, route, method)).withColumn("v", J.parse(F.col("body")))


def object_body(df: DataFrame) -> DataFrame:
    """Flag rows whose body parses as a JSON object."""
    return df.withColumn("body_ok", J.is_object(F.col("v")))
