"""Streaming forms of the log-driven jobs.

Each stream reads a table folder as a file source with its declared schema, so new log files are picked
up as they land. Results equal the batch forms:

- first_requests: replays, retries and redelivered events are told apart with one small state per request,
  which is forgotten when the watermark has passed it. No job reads its own earlier output.
- route_payment_events_stream: first requests are parsed and routed; the file sink lists each batch once.
- subscription_stream: keeps each account's latest tier and billing ids, and merges those that changed into
  the published accounts. Merging a batch twice gives the same accounts.
- item_view_stream: a stream-static join to the listings with an append-only file sink.
- refresh_reports: rebuilds the three seller report tables as of the moment of each trigger, and publishes
  them together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from souk.functions import json as J
from souk.operators import accounts as U
from souk.operators import analytics as A
from souk.operators import catalog as C
from souk.operators import payments as P
from souk.sources.publishing import publish, published_tables
from souk.sources.schemas import SCHEMAS
from souk.sources.tables import read_table, table_path

#: How late a row may come, and how long a request is remembered to know its copies.
REMEMBERED = timedelta(days=7)
_REQUEST = "seq bigint, ts timestamp, request_id string, user_id string, method string, route string, body string"


def stream_path(root: str, name: str) -> str:
    """A table folder streams as is; a table kept as one file streams through a
    glob that matches exactly that file (file sources list directories)."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]" if os.path.isfile(path) else path


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).parquet(stream_path(root, name))


def _start(writer, checkpoint: str, available_now: bool, every: str = "1 minute"):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def _first(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The row with the lowest seq when a request is first seen, then nothing."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(frames)
    if not state.exists:
        yield rows.nsmallest(1, "seq").drop(columns="_key")
    latest = max(int(rows["ts"].max().timestamp() * 1000), state.getCurrentWatermarkMs())
    state.update((True,))
    state.setTimeoutTimestamp(latest + int(REMEMBERED.total_seconds() * 1000))


def first_requests(log: DataFrame) -> DataFrame:
    """Each request of a streamed log once: webhooks by event id, unparsable ones by seq, others by request_id."""
    body = J.parse(F.col("body"))
    hook = F.when(J.is_object(body), F.concat(F.lit("event "), F.coalesce(J.string(body, "$.id"), F.lit("")))).otherwise(
        F.concat(F.lit("seq "), F.col("seq").cast("string")))
    key = F.when(F.col("route") == "/webhook", hook).otherwise(F.concat(F.lit("request "), "request_id"))
    rows = log.withWatermark("ts", f"{REMEMBERED.days} days").select(*[c.split()[0] for c in _REQUEST.split(", ")], key.alias("_key"))
    return rows.groupBy("_key").applyInPandasWithState(_first, _REQUEST, "seen boolean", "append", GroupStateTimeout.EventTimeTimeout)


def route_payment_events_stream(spark: SparkSession, root: str, target: str, checkpoint: str, available_now: bool = True):
    """Start the webhook-routing stream; returns the StreamingQuery."""
    hooks = first_requests(read_stream(spark, root, "api_requests").filter("route = '/webhook'"))
    routed = P.parsed_events(hooks).select("seq", "event_id", "event_type", "route")
    return _start(routed.writeStream.format("parquet").option("path", target), checkpoint, available_now)


def subscription_request_stream(spark: SparkSession, root: str, target: str, checkpoint: str, available_now: bool = True):
    """Write each webhook and tier request of the log once, as input of the subscription stream."""
    log = read_stream(spark, root, "api_requests").filter(
        "route = '/webhook' or (route = '/v1/users/subscription' and method = 'PATCH')")
    return _start(first_requests(log).writeStream.format("parquet").option("path", target), checkpoint, available_now)


def subscription_stream(spark: SparkSession, root: str, requests: str, target: str, checkpoint: str, available_now: bool = True):
    """Keep the accounts published under `target` at the latest tier and billing ids.

    `requests` is what subscription_request_stream writes. The state holds one row for each account that ever changed.
    """
    rows = spark.readStream.schema(_REQUEST).parquet(requests)
    changes = U.tier_changes(P.parsed_events(rows.filter("route = '/webhook'")),
                             rows.filter("route <> '/webhook'").withColumn("v", J.parse(F.col("body"))))

    def merge(batch: DataFrame, batch_id: int) -> None:
        now = published_tables(spark, target)
        accounts = spark.read.parquet(now["accounts"]) if now else read_table(spark, root, "accounts")
        latest = U.with_subscriptions(accounts, batch).select("user_id", *U.SUBSCRIPTION_COLUMNS)
        merged = accounts.drop(*U.SUBSCRIPTION_COLUMNS).join(latest, "user_id").select(accounts.columns)
        publish(spark, target, {"accounts": merged})

    return _start(U.latest_subscriptions(changes).writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def item_view_stream(spark: SparkSession, root: str, target: str, checkpoint: str, available_now: bool = True):
    kept = C.log_item_views(read_stream(spark, root, "item_views"), read_table(spark, root, "listings"))
    return _start(kept.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, available_now)


def refresh_reports(spark: SparkSession, root: str, target: str, checkpoint: str, as_of: str | None = None,
                    available_now: bool = True, every: str = "10 minutes"):
    """Publish new seller reports under `target` at every trigger, as of that moment unless `as_of` is given."""
    changes = read_stream(spark, root, "order_lines").select(F.lit("order_lines").alias("source")).unionByName(
        read_stream(spark, root, "item_views").select(F.lit("item_views").alias("source"))
    )
    if not available_now:
        # Reports also age while nothing is sold or viewed.
        ticks = spark.readStream.format("rate").load().select(F.lit("clock").alias("source"))
        changes = changes.unionByName(ticks)

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        moment = as_of or datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
        t = {n: read_table(s, root, n) for n in
             ("accounts", "listings", "order_headers", "order_lines", "item_views", "categories")}
        publish(s, target, {
            "basic": A.basic_report(t["listings"], t["order_headers"], t["order_lines"], moment),
            "pro": A.pro_report(t["accounts"], t["listings"], t["order_headers"], t["order_lines"],
                                t["item_views"], t["categories"], moment),
            "enterprise": A.enterprise_report(t["accounts"], t["listings"], t["order_headers"],
                                              t["order_lines"], moment),
        })

    return _start(changes.writeStream.foreachBatch(rebuild), checkpoint, available_now, every)
