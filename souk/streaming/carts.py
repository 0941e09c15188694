"""Cart replay as a stream with keyed state, one state per user.

Rows reach the state function unordered, within and across micro-batches. The
state keeps the user's settled cart (items and last accepted write) plus the
events not yet behind the watermark; settled events are applied in (ts, seq)
order and forgotten. Each call emits the user's cart with the pending events
applied provisionally, so once the log is fully read the emitted carts equal
the batch replay. Keys already applied are remembered for the watermark delay,
which drops client retries and provider redeliveries.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from souk.operators.carts import CART_LIFETIME_S, cart_event_rows
from souk.sources.tables import read_table
from souk.streaming.jobs import read_stream

WATERMARK = "3 days"
# Applied keys are remembered for twice the watermark delay, which covers retries and redeliveries.
SEEN_FOR_US = 2 * 3 * 86_400_000_000
_OUT = "user_id string, items string, last_write long, seen_batch long"
_STATE = "snapshot string"


def _apply(cart: dict, last: int | None, ev: dict) -> tuple[dict, int | None]:
    day = CART_LIFETIME_S * 1_000_000
    if ev["kind"] == "write" and ev["accepted"]:
        if last is not None and ev["ts"] - last >= day:
            cart = {}
        cart = dict(cart)
        cart[ev["item_id"]] = int(ev["quantity"])
        return cart, ev["ts"]
    if ev["kind"] == "remove":
        return {k: q for k, q in cart.items() if k != ev["item_id"]}, last
    if ev["kind"] == "clear":
        return {}, last
    return cart, last


def _replay(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    snap = json.loads(state.get[0]) if state.exists else {"cart": {}, "last": None, "pending": [], "seen": {}}
    pending = {e["key"]: e for e in snap["pending"]}
    for pdf in batches:
        for row in pdf.to_dict("records"):
            k = row["key"]
            if k in snap["seen"]:
                continue
            e = {"key": k, "ts": int(row["ts_us"]), "seq": int(row["seq"]), "kind": row["kind"],
                 "item_id": row["item_id"], "quantity": None if pd.isna(row["quantity"]) else int(row["quantity"]),
                 "accepted": bool(row["accepted"])}
            if k not in pending or e["seq"] < pending[k]["seq"]:
                pending[k] = e
    watermark = state.getCurrentWatermarkMs() * 1000
    ordered = sorted(pending.values(), key=lambda e: (e["ts"], e["seq"]))
    cart, last = snap["cart"], snap["last"]
    keep = []
    for e in ordered:
        if e["ts"] <= watermark:
            cart, last = _apply(cart, last, e)
            snap["seen"][e["key"]] = e["ts"]
        else:
            keep.append(e)
    horizon = watermark - SEEN_FOR_US
    snap["seen"] = {k: t for k, t in snap["seen"].items() if t >= horizon}
    snap.update({"cart": cart, "last": last, "pending": keep})
    state.update((json.dumps(snap),))
    view_cart, view_last = cart, last
    for e in keep:
        view_cart, view_last = _apply(view_cart, view_last, e)
    yield pd.DataFrame([{"user_id": key[0], "items": json.dumps(view_cart), "last_write": view_last,
                         "seen_batch": 0}])


def cart_stream(spark: SparkSession, root: str, target: str, checkpoint: str, available_now: bool = True):
    log = read_stream(spark, root, "api_requests")
    listings = read_table(spark, root, "listings")
    events = cart_event_rows(log, listings).withColumn("ts_us", F.unix_micros("ts")).withWatermark("ts", WATERMARK)
    carts = events.groupBy("user_id").applyInPandasWithState(
        _replay, _OUT, _STATE, "update", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("seen_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(target, f"batch={batch_id}")
        )

    writer = carts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def carts_from_stream(spark: SparkSession, target: str, as_of) -> DataFrame:
    """Live cart lines at as_of from the latest emission per user."""
    from souk.functions.timeutil import parse_instant, ts

    t = ts(parse_instant(as_of))
    latest = spark.read.parquet(target).groupBy("user_id").agg(
        F.max_by(F.struct("items", "last_write"), "seen_batch").alias("c")
    )
    lines = latest.select(
        "user_id", F.col("c.last_write").alias("last_write"),
        F.explode(F.from_json("c.items", "map<string,bigint>")).alias("item_id", "quantity"),
    )
    live = (F.unix_micros(t) - F.col("last_write")) < F.lit(CART_LIFETIME_S * 1_000_000)
    return lines.filter(live).select(
        "user_id", "item_id", "quantity",
        (F.timestamp_micros(F.col("last_write")) + F.expr(f"INTERVAL {CART_LIFETIME_S} SECONDS")).alias("expires_at"),
    )
