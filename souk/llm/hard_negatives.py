"""Hard negatives for contrastive training, found with inverted multi-indexes.

For an anchor and one of its positives (its best-scoring rows of the same label), a hard
negative is a row of another label that scores nearly as high: within a window below the
positive's score. Very high scores are left out as likely mislabelled positives.

All rows are dealt into shards of bounded size, and every anchor meets every shard. A shard
cuts its vectors in two halves and gives each half a codebook, so that a pair of codewords is
a cell. A query's inner product with any row of a cell is at most the sum of two half-scores,
each the product with the codeword plus the query half's length times the codeword's radius.
A heap walks the cells in the order of that sum and stops once no later cell can change the
result. Positives are settled first; their scores then fix the windows of the second walk.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import top_per_group
from souk.session import stored

#: Rows of a shard and anchors of a block: a task holds one of each at a time.
SHARD = 8192
#: Rows that a filled cell holds on average.
CELL = 128


class MultiIndex:
    """Vectors filed by the codewords of their two halves."""

    def __init__(self, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        self.halves = slice(None, half), slice(half, None)
        words = max(1, round((len(vectors) / CELL) ** 0.5))
        fitted = [_codebook(vectors[:, h].astype("f8"), words) for h in self.halves]
        self.books, self.radii = [f[0] for f in fitted], [f[2] for f in fitted]
        self.seconds = len(self.books[1])
        cell = fitted[0][1] * self.seconds + fitted[1][1]
        self.order = np.argsort(cell, kind="stable")
        self.edges = np.searchsorted(cell[self.order], np.arange(len(self.books[0]) * self.seconds + 1))
        self.vectors = vectors[self.order]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Filled cells as (highest score that a row in it can have, its places in `order`), highest first."""
        bounds = []
        for half, book, radius in zip(self.halves, self.books, self.radii, strict=True):
            part = query[half].astype("f8")
            bounds.append(book @ part + radius * np.sqrt(part @ part))
        first, second = (np.argsort(-b) for b in bounds)
        a, b = bounds[0][first], bounds[1][second]
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            cell = first[i] * self.seconds + second[j]
            if self.edges[cell] < self.edges[cell + 1]:
                # Rounding in the bound never hides a row.
                yield 1 - bound + 1e-9 * abs(bound), slice(self.edges[cell], self.edges[cell + 1])


def _codebook(points: np.ndarray, words: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords of the points, each point's codeword, and the radius around each codeword."""
    book = points[np.linspace(0, len(points) - 1, words).astype(int)]
    for last in [*[False] * rounds, True]:
        squared = (book**2).sum(axis=1) - 2 * points @ book.T
        code = squared.argmin(axis=1)
        if last:
            break
        sums, counts = np.zeros_like(book), np.bincount(code, minlength=len(book))
        np.add.at(sums, code, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    away, radius = np.sqrt(((points - book[code]) ** 2).sum(axis=1)), np.zeros(len(book))
    np.maximum.at(radius, code, away)
    return book, code, radius


def best_of(index: MultiIndex, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """(score, id) of the k best rows other than `own`: higher scores first, then smaller ids."""
    best: list[tuple[int, int]] = []
    for bound, rows in index.cells(query):
        if len(best) == k and bound < best[-1][0]:
            break
        scores, others = index.vectors[rows] @ query, ids[index.order[rows]]
        near = np.flatnonzero((others != own) & (scores >= (best[-1][0] if len(best) == k else -np.inf)))
        if len(near):
            near = near[np.lexsort((others[near], -scores[near]))[:k]]
            found = zip(scores[near].tolist(), others[near].tolist(), strict=True)
            best = sorted([*best, *found], key=lambda x: (-x[0], x[1]))[:k]
    return best


def windows_of(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, query: np.ndarray, label: int,
               tops: list[int], k: int, floor: int) -> list[tuple[int, int, int]]:
    """(top, score, id): for every top, the k best rows of other labels with floor% of top <= score <= top."""
    tops = sorted({int(t) for t in tops if t >= 0}, reverse=True)
    if not tops:
        return []
    lows = [-(-floor * t // 100) for t in tops]
    least = min(lows)  # no row below it can enter a window
    scores, others = np.empty(0, index.vectors.dtype), np.empty(0, "i8")
    for bound, rows in index.cells(query):
        if bound < least:
            break
        new = index.vectors[rows] @ query
        at = index.order[rows]
        fits = (new >= least) & (new <= tops[0]) & (labels[at] != label)
        if fits.any():
            scores, others = np.r_[scores, new[fits]], np.r_[others, ids[at[fits]]]
            order = np.lexsort((others, -scores))
            scores, others = scores[order], others[order]
            starts = np.searchsorted(-scores, [-t for t in tops])
            # A window with k rows is settled down to its k-th score, any other down to its floor.
            least = min(max(low, scores[s + k - 1]) if s + k <= len(scores) else low
                        for s, low in zip(starts, lows, strict=True))
    starts = np.searchsorted(-scores, [-t for t in tops])
    return [(top, int(scores[n]), int(others[n])) for top, low, s in zip(tops, lows, starts, strict=True)
            for n in range(s, min(s + k, len(scores))) if scores[n] >= low]


def _meet(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Run `search(shard of rows, block of anchors)` for all pairs of shards and blocks."""
    shards, blocks = (max(1, -(-df.count() // SHARD)) for df in (rows, anchors))
    dealt = F.xxhash64("id")
    left = rows.select("*", F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = anchors.select("*", F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   floor: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have (id, label, v) with whole-number components; `anchors` are rows of `vectors`. An anchor's
    positives are its `positives` best-scoring other rows of its label. Each gets the `negatives` best-scoring
    rows of other labels whose score lies between `floor` percent of the positive's score and that score.
    Ties go to the smaller id. Fewer are returned where fewer exist; a negative positive's window is empty.

    Rows with a NULL in any of the three columns take no part. Of rows with the same id, the one with the smallest
    label and vector counts. Shorter vectors are taken as filled up with zeros. Other columns are ignored.
    """
    vectors, anchors = (
        stored(df.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("v").cast("array<bigint>"))
               .dropna().groupBy("id").agg(F.min(F.struct("label", "v")).alias("x")).select("id", "x.*"), name)
        for df, name in ((vectors, "labelled-vectors"), (anchors, "anchors")))
    shape = vectors.agg(F.max(F.size("v")).alias("dims"), F.max(F.array_max(F.transform("v", F.abs))).alias("largest")).first()
    dims, largest = max(1, shape["dims"] or 1), shape["largest"] or 0
    # Sums of products are exact in double precision up to 2**53.
    kind = "f8" if largest * largest * dims < 1 << 53 else "i8"

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, labels = (np.asarray(table.column(c)) for c in ("id", "label"))
        lists = table.column("v").combine_chunks()
        filled, sizes = np.zeros((len(ids), dims), kind), np.asarray(lists.value_lengths())
        filled[np.arange(dims) < sizes[:, None]] = np.asarray(lists.flatten())
        return ids, labels, filled

    def by_columns(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    def nearest(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            (ids, labels, v), (own, wanted, queries) = read(rows), read(asked)
            for label in np.unique(wanted):
                alike = np.flatnonzero(labels == label)
                if len(alike):
                    index = MultiIndex(v[alike])
                    for n in np.flatnonzero(wanted == label):
                        found += [(own[n], other, score) for score, other in
                                  best_of(index, ids[alike], queries[n], own[n], positives)]
        return by_columns(found, ("id", "positive_id", "positive_score"))

    def below(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            (ids, labels, v), (own, wanted, queries) = read(rows), read(asked)
            index, tops = MultiIndex(v), asked.column("tops").to_pylist()
            for n in range(len(own)):
                found += [(own[n], *hit) for hit in windows_of(index, ids, labels, queries[n], wanted[n], tops[n], negatives, floor)]
        return by_columns(found, ("id", "positive_score", "negative_score", "negative_id"))

    pairs = _meet(vectors, anchors, nearest, "id bigint, positive_id bigint, positive_score bigint")
    pairs = stored(top_per_group(pairs, ["id"], [F.desc("positive_score"), F.asc("positive_id")], positives), "positives")
    tops = pairs.groupBy("id").agg(F.collect_set("positive_score").alias("tops"))  # at most `positives` values
    hits = _meet(vectors, anchors.join(tops, "id"), below,
                 "id bigint, positive_score bigint, negative_score bigint, negative_id bigint")
    best = top_per_group(hits, ["id", "positive_score"], [F.desc("negative_score"), F.asc("negative_id")], negatives, "rank")
    return pairs.join(best, ["id", "positive_score"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
