"""Near copies by SimHash: 64-bit fingerprints of word shingles, linked when few bits differ.

Fingerprints are compared exactly, in tiles. The set bits of each 16-bit quarter are
counted, and fingerprints with the same four counts form a tile group. If two
fingerprints differ in at most `radius` bits, so do their counts added up over the
quarters; tile pairs whose counts lie further apart are skipped. The others are compared
with exclusive-or and bit counts. Only different fingerprints take part, so any number of
exact copies costs one comparison, and a tile pair reports a spanning set of its links,
which keeps groups connected without listing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.graph import components
from souk.session import stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Fingerprints in one tile; two tiles are compared in blocks of this many by 1/16 of it.
TILE = 2048
QUARTERS = 4


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bit b is set if it is set in over half of the shingle hashes. No words: zero."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and white space only
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    counts = np.zeros(64, "int64")
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed long with the same bits. NULL text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view("i8"))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, print bigint")


def _counts(value: Column) -> Column:
    """Set bits of the four quarters, one byte each."""
    quarters = [F.bit_count(F.shiftrightunsigned(value, 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    return sum((c * (1 << (8 * q)) for q, c in enumerate(quarters)), F.lit(0)).cast("int")


def _steps(radius: int) -> list[int]:
    """Differences of counts within the radius, each unordered pair of groups once."""
    near = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    return [sum(x << (8 * q) for q, x in enumerate(d)) for d in near if d >= (0,) * QUARTERS]


def _compare(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    found = [np.empty((0, 2), "int64")]
    step = max(1, TILE // 16)
    for at in range(0, len(left), step):
        near = np.bitwise_count(left[at : at + step, None] ^ right[None, :]) <= radius
        found.append(np.argwhere(near) + (at, 0))
    i, j = np.concatenate(found).T
    return i, j


def _spanning(i: np.ndarray, j: np.ndarray) -> list[int]:
    """Positions of links that join parts not joined by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for n, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
        a, b = root(a), root(b)
        if a != b:
            parent[a] = b
            kept.append(n)
    return kept


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) pairs that connect different fingerprints within `radius` bits, and all that chains of them reach.

    `prints` has one row for each different fingerprint in column `print`.
    """
    grouped = prints.select("print", _counts(F.col("print")).alias("counts"))
    # A group of tiles exists for each combination of four counts from 0 to 16: at most 83,521 rows.
    sizes = grouped.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tiles = (
        grouped.join(sizes, "counts")
        .groupBy("counts", F.pmod(F.xxhash64("print"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("print").alias("prints"))
    )
    other = tiles.select(F.col("counts").alias("near"), F.col("tile").alias("tile_b"), F.col("prints").alias("b"))
    pairs = (
        tiles.withColumn("near", F.explode(F.array(*[F.col("counts") + s for s in _steps(radius)])))
        .join(other, "near")
        .filter((F.col("counts") != F.col("near")) | (F.col("tile") <= F.col("tile_b")))
        .select(F.col("prints").alias("a"), "b")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lefts, rights = [], []
            for n in range(batch.num_rows):
                a, b = (np.asarray(batch.column(k)[n].values).view("u8") for k in (0, 1))
                i, j = _compare(a, b, radius)
                differ = a[i] != b[j]
                i, j = a[i[differ]].view("i8"), b[j[differ]].view("i8")
                kept = _spanning(i, j)
                lefts.append(i[kept])
                rights.append(j[kept])
            if lefts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (lefts, rights)], ["a", "b"])

    return pairs.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    `docs` needs doc_id and text; other columns are ignored. One row for each row of `docs`.
    Texts without words share fingerprint zero and are linked like any others. Rows without
    doc_id get the component of their fingerprint; it is NULL if no linked row has an id.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = components(links(distinct, radius))
    roots = distinct.join(joined, distinct["print"] == joined["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = stored(roots.join(firsts, "root").select("print", "component_id"), "fingerprint-components")
    return prints.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near copies, with all its columns: that with the smallest doc_id.

    Rows without doc_id come last; of rows that share an id, the first stored one stays.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    # The rank of (doc_id, row) is what the search compares, so that repeated and missing ids are told apart.
    found = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), words, radius)
    rows = found.join(numbered.select(F.col("_row").alias("row"), F.col("doc_id").alias("id")),
                      F.col("row") == F.col("doc_id"))
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    firsts = rows.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row"))
    return numbered.join(firsts, "_row", "left_semi").drop("_row")
