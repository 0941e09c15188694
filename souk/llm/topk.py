"""Exact nearest vectors by inner product, with a pivot-distance index.

Every vector is filed under its nearest pivot, by its distance from it, so that vectors
stored next to each other form thin rings around a pivot. For a query at distance d from the
pivot, a vector in a ring from r0 to r1 is at least max(r0 - d, d - r1) away (triangle
inequality), which bounds its inner product. Each query visits rings in the order of that
bound and stops at the first ring that cannot reach its k-th best score.

Queries are searched in blocks of bounded size against the whole index. Equal vectors are
filed once, with the smallest ids they have: more than k + 1 of them can never be needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import top_per_group
from souk.session import stored

PIVOTS = 64
RING = 512
#: Query vectors searched at a time; a block is sent to every executor.
QUERY_BLOCK = 8192


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int, *kept: str) -> DataFrame:
    """(id, v, kept columns) with floor(scale * x) of each component. Rows without id or vector, or with a NULL
    or non-finite component, are left out; repeated rows count once."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                       *kept)
        .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad)
        .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v"), *kept)
        .distinct()
    )


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), dims)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 16 * RING) -> Iterator[pa.Table]:
    """Batches put together until they have some rings' worth of rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if any(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting)


def _first(order_by: tuple[np.ndarray, ...], groups: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k rows of each group, `order_by` as for lexsort."""
    order = np.lexsort((*order_by, groups))
    sorted_groups = groups[order]
    starts = np.flatnonzero(np.r_[True, sorted_groups[1:] != sorted_groups[:-1]])
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[nth < k]


class _Search:
    """Best classes of a block of queries among the rings that one task reads."""

    def __init__(self, queries: np.ndarray, pivots: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.norms = (queries.astype("f8") ** 2).sum(axis=1)
        self.to_pivot = _distances(queries, pivots)
        self.least = np.full(len(queries), -np.inf)  # k-th best score so far
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def visit(self, vectors: np.ndarray, ids: np.ndarray, pivot: np.ndarray, distance: np.ndarray) -> None:
        cuts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]])
        edges = [a for s, e in zip(cuts, np.r_[cuts[1:], len(pivot)], strict=True) for a in range(s, e, RING)]
        rings = list(zip(edges, [*edges[1:], len(pivot)], strict=True))
        bounds = np.empty((len(rings), len(self.queries)))
        squares = (vectors.astype("f8") ** 2).sum(axis=1)
        for r, (a, b) in enumerate(rings):
            d = self.to_pivot[:, pivot[a]]
            gap = np.maximum(0, np.maximum(distance[a:b].min() - d, d - distance[a:b].max()))
            bounds[r] = (self.norms + squares[a:b].max() - gap**2) / 2
        bounds += 1 + 1e-9 * np.abs(bounds)  # rounding never hides a vector
        order = np.argsort(-bounds, axis=0)
        active = np.arange(len(self.queries))
        for turn in order:  # the nearest ring of every query first, then the next
            active = active[bounds[turn[active], active] >= self.least[active]]
            if not len(active):
                break
            for r in np.unique(turn[active]):
                self._score(active[turn[active] == r], vectors, ids, *rings[r])
        self._shorten()

    def _score(self, mine: np.ndarray, vectors: np.ndarray, ids: np.ndarray, a: int, b: int) -> None:
        scores = self.queries[mine] @ vectors[a:b].T
        if b - a >= self.k:
            self.least[mine] = np.maximum(self.least[mine], np.partition(scores, b - a - self.k, axis=1)[:, b - a - self.k])
        q, x = np.nonzero(scores >= self.least[mine, None])
        self.found.append((mine[q], scores[q, x].astype("i8"), ids[a + x]))

    def _shorten(self) -> None:
        if self.found:
            q, score, ids = (np.concatenate(x) for x in zip(*self.found, strict=True))
            keep = _first((ids, -score), q, self.k)
            q, score, ids = q[keep], score[keep], ids[keep]
            full = np.bincount(q, minlength=len(self.queries)) >= self.k
            worst = np.full(len(self.queries), np.inf)
            np.minimum.at(worst, q, score)
            self.least[full] = np.maximum(self.least[full], worst[full])
            self.found = [(q, score, ids)]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = vectors.astype("f8"), pivots.astype("f8")
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def build_index(vectors: DataFrame, k: int, dims: int, kind: str) -> tuple[DataFrame, np.ndarray]:
    """Classes of equal vectors (v, first_id, ids, pivot, distance) stored ring by ring, and the pivots."""
    spark = vectors.sparkSession
    classes = stored(
        top_per_group(vectors, ["v"], [F.col("id").asc()], k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vector-classes")
    chosen = classes.orderBy(F.xxhash64("v"), "v").limit(PIVOTS).select("v").collect()
    pivots = np.array([r["v"] for r in chosen], kind).reshape(len(chosen), dims)
    shipped = spark.sparkContext.broadcast(pivots)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = _distances(_matrix(batch.column("v"), dims), shipped.value)
                nearest = distances.argmin(axis=1)
                columns = [batch.column("v"), batch.column("ids"), pa.array(nearest.astype("i4")),
                           pa.array(distances[np.arange(len(nearest)), nearest])]
                yield pa.RecordBatch.from_arrays(columns, ["v", "ids", "pivot", "distance"])

    filed = classes.mapInArrow(file, "v array<bigint>, ids array<bigint>, pivot int, distance double")
    ringed = filed.withColumn("first_id", F.col("ids")[0]).repartitionByRange("pivot", "distance", "first_id")
    return stored(ringed.sortWithinPartitions("pivot", "distance", "first_id"), "pivot-index"), pivots


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products of every query, ties to the smaller id.

    Both tables have (id, v) with whole-number components, as scaled_vectors gives them; a query is never its
    own answer. Shorter vectors are taken as filled up with zeros. Queries with fewer than k others get all.
    """
    spark = vectors.sparkSession
    vectors, queries = stored(vectors, "vectors"), stored(queries, "queries")
    shape = vectors.union(queries).agg(
        F.max(F.size("v")).alias("dims"), F.max(F.array_max(F.transform("v", F.abs))).alias("largest")).first()
    dims, largest = max(1, shape["dims"] or 1), shape["largest"] or 0
    # Sums of products are exact in double precision up to 2**53.
    kind = "f8" if largest * largest * dims < 1 << 53 else "i8"
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("v"))).alias("v")
    index, pivots = build_index(vectors.select("id", filled), k, dims, kind)
    queries = queries.select("id", filled)
    asked = stored(queries.select("v").distinct().withColumn("query", F.monotonically_increasing_id()), "query-vectors")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for n in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == n).toArrow().combine_chunks()
        numbers = np.asarray(block.column("query"))
        matrix = np.asarray(block.column("v").combine_chunks().flatten()).reshape(len(numbers), dims).astype(kind)
        shipped = spark.sparkContext.broadcast((numbers, matrix, pivots))

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            numbers, matrix, pivots = shipped.value
            state = _Search(matrix, pivots, k + 1) if len(numbers) else None
            for rows in _gathered(batches if state else iter(())):
                state.visit(_matrix(rows.column("v").combine_chunks(), dims).astype(kind),
                            *(np.asarray(rows.column(c)) for c in ("first_id", "pivot", "distance")))
            if state and state.found:
                q, score, ids = state.found[0]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers[q], score, ids)],
                                                 ["query", "score", "first_id"])

        part = index.select("v", "first_id", "pivot", "distance").mapInArrow(
            search, "query bigint, score bigint, first_id bigint")
        best = top_per_group(part, ["query"], [F.col("score").desc(), F.col("first_id").asc()], k + 1)
        part = stored(best, "nearest-classes")
        found = part if found is None else found.union(part)
    rows = found.join(index.select("first_id", "ids"), "first_id").select("query", "score", F.explode("ids").alias("other"))
    rows = top_per_group(rows, ["query"], [F.col("score").desc(), F.col("other").asc()], k + 1)
    # At most k + 1 answers a query vector; leaving out the query's own row keeps k.
    answers = rows.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "other"))).alias("best"))
    own = queries.join(asked, "v").select("id", "query").join(answers, "query")
    kept = F.slice(F.filter("best", lambda x: x["other"] != F.col("id")), 1, k)
    return own.select(F.col("id").alias("query_id"), F.posexplode(kept).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.other").alias("id"), (-F.col("x.s")).alias("score"))
