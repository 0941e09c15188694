"""Pack token sequences of many documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Which lengths share a
sequence is planned on the histogram of piece lengths, which has at most `limit`
rows however large the corpus is: for each sequence, a subset-sum over the lengths
still available finds the fullest combination that fits, which is then removed.
A combination is reused as long as its lengths last, which is what removing it
once per sequence would lead to. Pieces are then numbered within their length and
take the places the plan holds for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.wordbpe import word_bpe
from souk.operators.ranking import positions
from souk.session import stored

LIMIT = 2048
#: Rows of one length are numbered in this many separate parts.
PARTS = 512

PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, ids_crc32 bigint"


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = LIMIT, end_id: int = 0) -> DataFrame:
    """Pieces of at most `limit` tokens of every document, each document closed by `end_id`.

    `docs` needs doc_id and text (NULL: empty); other columns are ignored. `ids` holds
    little-endian uint16 token ids; `ids_crc32` is taken over the ids as uint32.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    close = np.array([end_id], "<u2").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(shipped.value)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            columns: list[list] = [[], [], [], [], [], []]
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode([t or "" for t in texts]), strict=True):
                ids += close
                for n, at in enumerate(range(0, len(ids), 2 * limit)):
                    part = ids[at : at + 2 * limit]
                    crc = zlib.crc32(np.frombuffer(part, "<u2").astype("<u4").tobytes())
                    for column, value in zip(columns, (doc_id, n, at // 2, len(part) // 2, part, crc), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class _Reachable:
    """Sums that the lengths still available can make: bit s of `sums[k]` stands for lengths[k:] making s.

    `lengths` descends, so using up long pieces leaves most of the table as it is.
    """

    def __init__(self, counts: dict[int, int], limit: int):
        self.limit, self.counts = limit, counts
        self.lengths = sorted(counts, reverse=True)
        self.sums = [1] * (len(self.lengths) + 1)
        self._rebuild(len(self.lengths) - 1)

    def _rebuild(self, last: int) -> None:
        full = (1 << (self.limit + 1)) - 1
        for k in range(last, -1, -1):
            length, sums = self.lengths[k], self.sums[k + 1]
            left, step = min(self.counts[length], self.limit // length), 1
            while left:  # 1, 2, 4, ... copies make up every number of copies
                take = min(step, left)
                sums |= (sums << (length * take)) & full
                left -= take
                step *= 2
            self.sums[k] = sums

    def fullest(self) -> list[tuple[int, int]]:
        """(length, copies) of the fullest combination; of equally full ones, that with the longest pieces."""
        rest, chosen = self.sums[0].bit_length() - 1, []
        for k, length in enumerate(self.lengths):
            if not rest:
                break
            most = min(self.counts[length], rest // length)
            copies = next(c for c in range(most, -1, -1) if self.sums[k + 1] >> (rest - c * length) & 1)
            if copies:
                chosen.append((length, copies))
                rest -= copies * length
        return chosen

    def remove(self, chosen: list[tuple[int, int]], times: int) -> None:
        last = -1
        for length, copies in chosen:
            before = self.counts[length]
            self.counts[length] -= copies * times
            if min(before, self.limit // length) != min(self.counts[length], self.limit // length):
                last = self.lengths.index(length)
                if not self.counts[length]:
                    del self.lengths[last], self.sums[last], self.counts[length]
                    last -= 1
        self._rebuild(last)


def plan_sequences(histogram: dict[int, int], limit: int = LIMIT) -> list[tuple[int, list[tuple[int, int]]]]:
    """(number of sequences, their combination of lengths), until no piece is left."""
    if any(not 0 < n <= limit for n in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {limit}")
    left = _Reachable({n: c for n, c in histogram.items() if c}, limit)
    plan = []
    while left.lengths:
        chosen = left.fullest()
        times = min(left.counts[n] // c for n, c in chosen)
        plan.append((times, chosen))
        left.remove(chosen, times)
    return plan


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first position, first sequence, copies in each, offset of the first copy)."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, chosen in plan:
        offset = 0
        for length, copies in chosen:
            rows.setdefault(length, []).append((used.get(length, 0), sequence, copies, offset))
            used[length] = used.get(length, 0) + copies * times
            offset += length * copies
        sequence += times
    return {length: np.array(r, "int64") for length, r in rows.items()}


def pack(pieces: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with doc_id, piece and length (1 to `limit`).

    Every row gets a place; the rows of a sequence lie one after another from offset 0.
    Repeated rows are packed like any others; an empty table stays empty. `pieces` is
    read twice, so pass a stored table.
    """
    # At most `limit` rows, one for each length.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, limit)))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    numbered = positions(pieces, ["length"], part, [F.col("doc_id"), F.col("piece")], "_nth")

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, nth):
        import pandas as pd

        sequence, offset = np.zeros(len(length), "int64"), np.zeros(len(length), "int64")
        lengths, at = length.to_numpy(), nth.to_numpy() - 1
        for one in np.unique(lengths):
            mine = np.flatnonzero(lengths == one)
            first, start, copies, begin = places.value[int(one)].T
            row = np.searchsorted(first, at[mine], "right") - 1
            turn = at[mine] - first[row]
            sequence[mine] = start[row] + turn // copies[row]
            offset[mine] = begin[row] + turn % copies[row] * one
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.withColumn("_place", place("length", "_nth"))
    return placed.withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")}).drop(
        "_nth", "_place"
    )


def stored_pieces(docs: DataFrame, vocabulary: str, limit: int = LIMIT, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents as a stored table, ready to be packed."""
    pieces = token_pieces(docs, vocabulary, limit)
    return stored(pieces if with_ids else pieces.drop("ids"), "token-pieces")


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Token ids of all documents with their places in the packed sequences."""
    return pack(stored_pieces(docs, vocabulary, limit), limit)
