"""Deal documents into shards of nearly equal bytes without separating equal texts.

Best-fit decreasing: groups of equal texts are sorted by size, and each enters the bin
with the least room that still holds it. The groups are far too many for one task, so
the rule is applied twice. Groups are spread over about sqrt(n) cells, and each cell
packs its own into parcels; the parcels, again about sqrt(n), are then packed into the
shards. The capacity of a shard is the smallest with which the parcels fit.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import positions
from souk.session import stored

#: Bytes that a stored document takes besides its text.
OVERHEAD = 8
#: A parcel holds at most this part of a shard.
PARCELS_PER_SHARD = 64
#: Rows of one shard are numbered in this many separate parts.
PARTS = 1024
LEAF = 512


class Rooms:
    """Bins by remaining room, in a balanced tree of two levels: sorted leaves that split when full."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.lowest: list[tuple[int, int]] = [(-1, -1)]

    def add(self, room: int, bin_: int) -> None:
        at = max(0, bisect_left(self.lowest, (room, bin_ + 1)) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, bin_))
        if len(leaf) > LEAF:
            self.leaves[at : at + 1] = [leaf[: LEAF // 2], leaf[LEAF // 2 :]]
            self.lowest.insert(at + 1, leaf[LEAF // 2])

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room of at least `size`."""
        at = max(0, bisect_left(self.lowest, (size, -1)) - 1)
        while at < len(self.leaves):
            leaf = self.leaves[at]
            if (i := bisect_left(leaf, (size, -1))) < len(leaf):
                found = leaf.pop(i)
                if not leaf and len(self.leaves) > 1:
                    del self.leaves[at], self.lowest[at]
                    self.lowest[0] = (-1, -1)
                return found
            at += 1
        return None


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of every size, bins numbered from 0. A size above the capacity has a bin to itself."""
    rooms, bins, opened = Rooms(), np.zeros(len(sizes), "int64"), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = rooms.take(size) if size <= capacity else None
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        bins[i] = found[1]
        if found[0] > size:
            rooms.add(found[0] - size, found[1])
    return bins


def fewest_bins(sizes: np.ndarray, count: int) -> np.ndarray:
    """Best fit into at most `count` bins, with the smallest capacity found that needs no more."""
    low, high = max(1, int(sizes.sum()) // max(1, 2 * count)), max(1, int(sizes.sum()))
    best = np.zeros(len(sizes), "int64")
    while low < high:
        middle = (low + high) // 2
        bins = best_fit(sizes, middle)
        if len(bins) and bins.max() >= count:
            low = middle + 1
        else:
            best, high = bins, middle
    return best


def text_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size in bytes, checksum and digest of each document; NULL texts form one group."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.md5("text")).alias("digest"),
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard (0 to shards - 1) and slot (0, 1, ... within the shard).

    `docs` needs doc_id and text; other columns are ignored. Equal texts share a shard. A group
    of equal texts larger than an even share has a shard to itself; fewer groups than shards
    leave some shards empty. Repeated rows are placed like any others.
    """
    rows = stored(text_sizes(docs).withColumn("digest", F.coalesce("digest", F.lit(b""))), "text-sizes")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    total = groups.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    cells = max(1, math.isqrt(total["n"]))
    parcel_size = max(1, min(total["size"] // cells, total["size"] // (shards * PARCELS_PER_SHARD)))

    def into_parcels(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("digest", ignore_index=True)
        return pd.DataFrame({"digest": cell["digest"], "size": cell["size"], "cell": key[0],
                             "parcel": best_fit(cell["size"].to_numpy(), parcel_size)})

    parcels = stored(
        groups.groupBy(F.pmod(F.xxhash64("digest"), F.lit(cells)).alias("cell"))
        .applyInPandas(into_parcels, "digest binary, size bigint, cell bigint, parcel bigint"), "parcels")
    # About sqrt(n) cells with a few parcels each, and at most 2 * shards * PARCELS_PER_SHARD more.
    sums = parcels.groupBy("cell", "parcel").agg(F.sum("size").alias("size")).orderBy("cell", "parcel").toPandas()
    sums["shard"] = fewest_bins(sums["size"].to_numpy(dtype="int64"), shards)
    places = docs.sparkSession.createDataFrame(
        sums[["cell", "parcel", "shard"]].astype("int64"), "cell bigint, parcel bigint, shard bigint")
    shard_of = parcels.join(places, ["cell", "parcel"]).select("digest", F.col("shard").cast("int"))
    placed = stored(rows.join(shard_of, "digest").drop("digest"), "placed-documents")
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS))
    return positions(placed, ["shard"], part, [F.col("doc_id"), F.col("text_crc32")], "slot").withColumn(
        "slot", F.col("slot").cast("long") - 1)
