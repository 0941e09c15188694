"""Applied-voucher lookup as a stream with keyed state, one state per user.

Events are accepted voucher applications, paid-order clears and checkouts.
The state keeps the voucher in force after the settled events (behind the
watermark) and the events still pending; every call answers each pending
checkout from the settled voucher plus the pending events before it, so once
the log is read the answers equal the batch lookup.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from souk.functions import json as J
from souk.operators.carts import VOUCHER_LIFETIME_S, cart_event_rows
from souk.sources.tables import read_table
from souk.streaming.jobs import read_stream

WATERMARK = "3 days"
SEEN_FOR_US = 2 * 3 * 86_400_000_000
_OUT = "request_id string, voucher_id string, discount_percent double, seen_batch long"
_STATE = "snapshot string"


def voucher_event_rows(log: DataFrame, vouchers: DataFrame, listings: DataFrame) -> DataFrame:
    """Per log row: accepted applies, paid-order clears and checkouts, keyed by request or event id."""
    v = J.parse(F.col("body"))
    applies = log.filter((F.col("route") == "/vouchers/apply") & (F.col("method") == "POST")).select(
        "request_id", "seq", "ts", "user_id", F.when(J.is_object(v), J.string(v, "$.code")).alias("code")
    ).join(vouchers.select("code", "voucher_id", "expires_at", "usage_limit", "times_used",
                           F.col("discount_percent").cast("double").alias("d")), "code")
    limited = F.col("usage_limit").isNotNull() & (F.col("usage_limit") != 0)
    ok = (F.length("code") > 0) & ~F.coalesce(F.col("expires_at") < F.col("ts"), F.lit(False)) & ~(
        limited & F.coalesce(F.col("times_used") >= F.col("usage_limit"), F.lit(False)))
    applies = applies.filter(ok).select(
        F.col("request_id").alias("key"), "user_id", "ts", "seq", F.lit("apply").alias("kind"), "voucher_id", "d")
    clears = cart_event_rows(log.filter(F.col("route") == "/webhook"), listings).select(
        "key", "user_id", "ts", "seq", "kind", F.lit(None).cast("string").alias("voucher_id"),
        F.lit(None).cast("double").alias("d"))
    checkouts = log.filter((F.col("route") == "/create-checkout-session") & (F.col("method") == "POST")).select(
        F.col("request_id").alias("key"), F.coalesce("user_id", F.lit("")).alias("user_id"), "ts", "seq",
        F.lit("checkout").alias("kind"), F.lit(None).cast("string").alias("voucher_id"),
        F.lit(None).cast("double").alias("d"))
    return applies.filter(F.col("user_id").isNotNull()).unionByName(clears).unionByName(checkouts)


def _answer(current, e):
    if current is not None and current["voucher_id"] is not None and \
            e["ts"] - current["at"] < VOUCHER_LIFETIME_S * 1_000_000:
        return current["voucher_id"], current["d"]
    return None, 0.0


def _lookup(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    snap = json.loads(state.get[0]) if state.exists else {"current": None, "pending": [], "seen": {}}
    pending = {e["key"]: e for e in snap["pending"]}
    for pdf in batches:
        for row in pdf.to_dict("records"):
            k = row["key"]
            if k in snap["seen"]:
                continue
            e = {"key": k, "ts": int(row["ts_us"]), "seq": int(row["seq"]), "kind": row["kind"],
                 "voucher_id": row["voucher_id"], "d": None if pd.isna(row["d"]) else float(row["d"])}
            if k not in pending or e["seq"] < pending[k]["seq"]:
                pending[k] = e
    order = sorted(pending.values(), key=lambda e: (e["ts"], e["kind"] == "checkout", e["seq"]))
    watermark = state.getCurrentWatermarkMs() * 1000
    current, keep, out = snap["current"], [], []
    settled = True
    view = current
    for e in order:
        settled = settled and e["ts"] <= watermark
        if e["kind"] == "checkout":
            out.append((e["key"], *_answer(view, e)))
        else:
            view = {"at": e["ts"], "voucher_id": e["voucher_id"], "d": e["d"]}
        if settled:
            current = view
            snap["seen"][e["key"]] = e["ts"]
        else:
            keep.append(e)
    snap["seen"] = {k: t for k, t in snap["seen"].items() if t >= watermark - SEEN_FOR_US}
    snap.update({"current": current, "pending": keep})
    state.update((json.dumps(snap),))
    yield pd.DataFrame(out, columns=["request_id", "voucher_id", "discount_percent"]).assign(seen_batch=0)


def voucher_stream(spark: SparkSession, root: str, target: str, checkpoint: str, available_now: bool = True):
    log = read_stream(spark, root, "api_requests")
    events = voucher_event_rows(log, read_table(spark, root, "vouchers"), read_table(spark, root, "listings"))
    events = events.withColumn("ts_us", F.unix_micros("ts")).withWatermark("ts", WATERMARK)
    answers = events.groupBy("user_id").applyInPandasWithState(
        _lookup, _OUT, _STATE, "update", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("seen_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(target, f"batch={batch_id}"))

    writer = answers.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("update").start()


def vouchers_from_stream(spark: SparkSession, target: str) -> DataFrame:
    """Latest answer per checkout request."""
    return spark.read.parquet(target).groupBy("request_id").agg(
        F.max_by(F.struct("voucher_id", "discount_percent"), "seen_batch").alias("a")
    ).select("request_id", "a.voucher_id", "a.discount_percent")
