"""Pack documents into training sequences together with the documents most like them.

Documents are sorted by their most telling tokens, so that related ones meet, and dealt into shards of
bounded size. A shard's inverted index ranks by BM25, with document frequencies counted over the whole
corpus. One document opens a window; its best unused neighbours fill it one after another. The last one
is cut where the window ends, and what is left of it opens the next window, so every window is full.
What a shard has left in the end goes into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.packing import token_pieces
from souk.session import stored

LIMIT = 4096
#: A shard ends with the document that reaches either number.
SHARD_DOCS, SHARD_TOKENS = 8192, 4_000_000
#: Most telling tokens of a document that its neighbours are looked up by.
QUERY_TERMS = 24
#: Neighbours ranked by one lookup; a window that needs more looks up again.
RANKED = 48
#: The usual saturation of repeated terms, and the weight of a document's length.
K1, B = 1.2, 0.75
TERMS = 1 << 16


def _terms(ids: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.frombuffer(ids, "<u2"), return_counts=True)


class Bm25:
    """What a term is worth in a document: `rarity` for every token id, the corpus' mean length."""

    def __init__(self, found_in: np.ndarray, docs: int, mean_length: float):
        # A term of a single document has no neighbours to find.
        self.rarity = np.where(found_in > 1, np.log1p((docs - found_in + 0.5) / (found_in + 0.5)), 0).astype("f4")
        self.mean_length = max(mean_length, 1)

    def weights(self, terms: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
        return self.rarity[terms] * (counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / self.mean_length)))


def corpus_statistics(tokens: DataFrame) -> Bm25:
    """Document frequencies of all token ids (at most TERMS rows), number and mean length of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in = np.zeros(TERMS, "i8")
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                found_in[_terms(ids)[0]] += 1
        used = np.flatnonzero(found_in)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found_in[used])], ["term", "n"])

    rows = tokens.select("ids").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found_in = np.zeros(TERMS, "i8")
    for row in rows:
        found_in[row["term"]] = row["n"]
    docs, mean = tokens.agg(F.count(F.lit(1)), F.avg("length")).first()
    return Bm25(found_in, docs, mean or 0)


class Shard:
    """An inverted index over some documents, and which of them are still unused."""

    def __init__(self, texts: list[bytes], bm25: Bm25):
        found = [_terms(ids) for ids in texts]
        sizes = [len(terms) for terms, _ in found]
        self.lengths = [len(ids) // 2 for ids in texts]
        self.first = np.cumsum([0, *sizes])
        self.terms = np.concatenate([terms for terms, _ in found])
        length = np.repeat(self.lengths, sizes)
        self.weights = bm25.weights(self.terms, np.concatenate([n for _, n in found]), length).astype("f4")
        order = np.argsort(self.terms, kind="stable")
        self.posted, self.worth = np.repeat(np.arange(len(texts)), sizes)[order], self.weights[order]
        self.edges = np.searchsorted(self.terms[order], np.arange(TERMS + 1))
        self.unused = np.ones(len(texts), bool)

    def neighbours(self, doc: int) -> list[int]:
        """The best unused documents sharing telling terms with `doc`, best first."""
        own = slice(self.first[doc], self.first[doc + 1])
        terms, weights = self.terms[own], self.weights[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        lists = [slice(self.edges[t], self.edges[t + 1]) for t in terms.tolist()]
        scores = np.bincount(np.concatenate([self.posted[x] for x in lists]), np.concatenate([self.worth[x] for x in lists]),
                             len(self.unused)) * self.unused
        best = np.argpartition(-scores, RANKED)[:RANKED] if len(scores) > RANKED else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))].tolist()

    def windows(self, limit: int) -> Iterator[list[tuple[int, int, int]]]:
        """The shard's windows as (document, start, length); all but the last are full."""
        window, room = [], limit
        for doc in range(len(self.unused)):
            start, seed, waiting = 0, doc, []
            while doc is not None and (start or self.unused[doc]):
                if room == limit:
                    seed, waiting = doc, []
                self.unused[doc] = False
                length = min(room, self.lengths[doc] - start)
                window.append((doc, start, length))
                room, start = room - length, start + length
                done = start == self.lengths[doc]
                if not room:
                    yield window
                    window, room = [], limit
                    doc = None if done else doc
                elif done:
                    waiting = waiting or self.neighbours(seed)
                    doc, start = (waiting.pop(0) if waiting else None), 0
        if window:
            yield window


def in_powers_of_two(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a window into sequences whose lengths are powers of two, longest first."""
    left = sum(length for _, _, length in window)
    parts = list(reversed(window))
    while left:
        room = 1 << (left.bit_length() - 1)
        left, sequence = left - room, []
        while room:
            doc, start, length = parts.pop()
            taken = min(room, length)
            sequence.append((doc, start, taken))
            room -= taken
            if taken < length:
                parts.append((doc, start + taken, length - taken))
        yield sequence


PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def pack_related(docs: DataFrame, vocabulary: str, limit: int = LIMIT, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their places in sequences of related documents.

    `docs` needs doc_id and text (NULL: empty); other columns are ignored. A document is its tokens, then `end_id`; every
    token lies in one piece. `start` counts the document's tokens before the piece, `offset` the sequence's. Sequences have
    `limit` tokens or a power of two below it. `ids` holds little-endian uint16 token ids (NULL without `with_ids`);
    `ids_crc32` is taken over them as uint32. Repeated rows are packed like any others, an empty table gives no pieces.
    """
    texts = token_pieces(docs, vocabulary, 1 << 29, end_id).select("doc_id", "ids", "length", "ids_crc32")
    tokens = stored(texts, "token-texts", "zstd")
    bm25 = tokens.sparkSession.sparkContext.broadcast(corpus_statistics(tokens))

    def add_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = []
            for ids in batch.column("ids").to_pylist():
                terms, counts = _terms(ids)
                best = np.argsort(-bm25.value.weights(terms, counts, len(ids) // 2), kind="stable")[:2]
                topics.append(int(terms[best[0]]) << 16 | int(terms[best[-1]]))
            yield batch.append_column("topic", pa.array(topics, pa.int64()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for doc_ids, ids in _shards(batches):
            shard, found = Shard(ids, bm25.value), []
            for window in shard.windows(limit):
                full = sum(length for _, _, length in window) == limit
                for pieces in [window] if full else in_powers_of_two(window):
                    offset = 0
                    for doc, start, length in pieces:
                        part = ids[doc][2 * start : 2 * (start + length)]
                        crc = zlib.crc32(np.frombuffer(part, "<u2").astype("<u4").tobytes())
                        found.append((doc_ids[doc], start, length, part if with_ids else None, crc, shard.lengths[doc], sequence, offset))
                        offset += length
                    sequence += 1
            kinds = [pa.binary() if n == 3 else pa.int64() for n in range(8)]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    order = ["topic", "doc_id", "length", "ids_crc32"]
    topics = tokens.mapInArrow(add_topic, "doc_id bigint, ids binary, length int, ids_crc32 bigint, topic bigint")
    related = stored(topics, "topics", "zstd").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(related.select("doc_id", "ids").mapInArrow(pack, PIECES), "related-sequences")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    doc_ids: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            doc_ids.append(doc_id)
            texts.append(ids)
            size += len(ids) // 2
            if len(texts) == SHARD_DOCS or size >= SHARD_TOKENS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts
