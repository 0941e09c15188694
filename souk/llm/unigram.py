"""Encode texts into the most likely pieces of a vocabulary, and decode them again.

Pieces lie in a double-array trie with their log scores. Texts are first cut wherever no piece
holds the two neighbouring bytes side by side: before the space that begins a word, and mostly
around punctuation. Each distinct part of a few thousand texts is then solved once, by dynamic
programming over its bytes (Viterbi), many parts side by side: step by step, all parts still
matching move on to their next trie state. Characters that no piece covers become byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNKNOWN_PENALTY = 10.0
#: Bytes of texts that are encoded together, and rows that are handed on at once.
TOGETHER, ROWS = 8 << 20, 1000
#: Bytes of parts that are solved side by side.
SIDE_BY_SIDE = 1 << 19


class DoubleArray:
    """Trie of byte strings: the state after byte c is base[state] + c if check there names the state."""

    def __init__(self, keys: dict[bytes, int]):
        size = 1 << 16
        self.base, self.check = np.zeros(size, "i4"), np.full(size, -1, "i4")
        self.value = np.full(size, -1, "i4")
        ordered = sorted(keys)
        self.check[0] = 0
        found: dict[int, int] = {}
        todo = [(0, 0, len(ordered), 0)]
        while todo:
            state, low, high, depth = todo.pop()
            if low < high and len(ordered[low]) == depth:
                self.value[state] = keys[ordered[low]]
                low += 1
            if low == high:
                continue
            first, at = [], low
            while at < high:
                byte, start = ordered[at][depth], at
                while at < high and ordered[at][depth] == byte:
                    at += 1
                first.append((byte, start, at))
            bytes_ = np.array([b for b, _, _ in first])
            base = self._room(bytes_, found)
            self.base[state] = base
            self.check[base + bytes_] = state
            todo += [(base + b, s, e, depth + 1) for b, s, e in first]

    def _room(self, bytes_: np.ndarray, found: dict[int, int]) -> int:
        """A base at which the slots of all `bytes_` are free. `found` remembers where states with as many
        followers last found room: before that, there is hardly any left."""
        at = found.get(len(bytes_), 256)
        while True:
            if at + 4096 + 256 >= len(self.check):
                self.base, self.check, self.value = (
                    np.concatenate((x, np.full(len(x), fill, "i4")))
                    for x, fill in ((self.base, 0), (self.check, -1), (self.value, -1)))
            bases = np.flatnonzero(self.check[at : at + 4096] < 0) + at - bytes_[0]
            fits = (self.check[bases[:, None] + bytes_] < 0).all(axis=1)
            if fits.any():
                base = int(bases[fits.argmax()])
                found[len(bytes_)] = base + int(bytes_[0])
                return base
            at += 4096


class Unigram:
    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = [(i, p.piece, p.score, p.type) for i, p in enumerate(proto.pieces)]
        usable = [(i, p, s) for i, p, s, kind in pieces if kind in (NORMAL, USER_DEFINED)]
        if proto.normalizer_spec.precompiled_charsmap or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("expected a model without character normalisation and with leading markers")
        if any(MARK in p.lstrip(MARK) for _, p, _ in usable):
            raise ValueError("pieces must not reach over the start of a word")
        # A marker is one byte, a space, unless the model has to spell it in byte pieces.
        self.mark = " " if any(p == MARK for _, p, _ in usable) else MARK
        keys = {p.replace(MARK, self.mark).encode(): i for i, p, _ in usable if " " not in p}
        self.trie = DoubleArray(keys)
        self.score = np.array([s for _, _, s, _ in pieces], "f8")
        self.unknown_score = min((s for _, _, s in usable), default=0.0) - UNKNOWN_PENALTY
        self.unknown = next((i for i, _, _, kind in pieces if kind == UNKNOWN), 0)
        self.byte_ids = np.full(256, self.unknown, "i4")
        self.text_of: list[bytes] = [b""] * len(pieces)
        for i, piece, _, kind in pieces:
            if kind == BYTE:
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.text_of[i] = bytes([int(piece[3:-1], 16)])
            elif kind in (NORMAL, USER_DEFINED):
                self.text_of[i] = piece.replace(MARK, " ").encode()
        self.length = np.ones(len(pieces), "i4")  # bytes that a piece covers
        self.length[list(keys.values())] = list(map(len, keys))
        #: Whether some piece holds the second byte right after the first. A character's bytes stay together.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for key in keys:
            self.joined[list(key[:-1]), list(key[1:])] = True
        #: Trie states and pieces (or -1) after the first and the first two bytes.
        self.first, self.first_piece = self._step(np.zeros(256, "i4"), np.arange(256))
        self.second, self.second_piece = self._step(np.repeat(self.first, 256), np.tile(np.arange(256), 256))

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The trie states after one more byte, and the pieces that end there; -1 where there is none."""
        following = self.trie.base[state] + byte
        go = (state >= 0) & (self.trie.base[state] > 0) & (self.trie.check[following] == state)
        return np.where(go, following, -1).astype("i4"), np.where(go, self.trie.value[following], -1).astype("i4")

    def solve(self, parts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """int32 ids of each part's best pieces."""
        offsets, text = np.frombuffer(parts.buffers()[1], "i8"), np.frombuffer(parts.buffers()[2], "u1")
        lengths = np.diff(offsets[: len(parts) + 1])
        order = np.argsort(lengths, kind="stable")
        found, counts, at = [], [np.zeros(1, "i8")], 0
        while at < len(order):
            some = order[at : at + SIDE_BY_SIDE]
            fit = np.searchsorted(np.arange(1, len(some) + 1) * (lengths[some] + 2), SIDE_BY_SIDE, "right")
            some = some[: max(fit, 1)]  # parts are padded to the longest
            ids, n = self._viterbi(text, offsets[some], lengths[some])
            found.append(ids)
            counts.append(n)
            at += len(some)
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
        return _binary(np.concatenate(found), np.cumsum(np.concatenate(counts)) * 4).take(pa.array(place))

    def _viterbi(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best pieces of parts in ascending order of length, and their number for each part."""
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        width, many = int(lengths[-1]), len(lengths)
        # What lies behind a part's end is never looked back at: paths begin at the end.
        beyond = width + 2
        at = np.arange(beyond)[:, None]
        letters = np.where(at < lengths, text[np.minimum(starts + at, len(text) - 1)], 0)
        best = np.full((beyond + 1, many), -np.inf)
        best[0] = 0
        piece = np.zeros((beyond + 1, many), "i4")
        longer = np.searchsorted(lengths, np.arange(width), "right")

        def reach(end: int, rows: np.ndarray, ids: np.ndarray, now: np.ndarray) -> None:
            score = now + self.score[ids]
            better = score > best[end][rows]
            rows = rows[better]
            best[end][rows], piece[end][rows] = score[better], ids[better]

        for start in range(width):
            rows = np.arange(longer[start], many)
            lead = letters[start][rows]
            if (lead >= 0x80).any():
                rows = rows[lead & 0xC0 != 0x80]
                lead = letters[start][rows]
            now = best[start][rows]
            single = self.first_piece[lead]
            known = single >= 0
            reach(start + 1, rows[known], single[known], now[known])
            wide = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)  # bytes of the character
            covered = known & (wide == 1)
            pair = lead.astype("i4") * 256 + letters[start + 1][rows]
            active, n = np.flatnonzero(self.second[pair] >= 0), 2
            state, ids = self.second[pair[active]], self.second_piece[pair[active]]
            while True:
                hit = np.flatnonzero(ids >= 0)
                if len(hit):
                    mine = active[hit]
                    reach(start + n, rows[mine], ids[hit], now[mine])
                    if n <= 4:
                        covered[mine] |= wide[mine] == n
                more = np.flatnonzero(base[state] > 0)
                if not len(more) or start + n >= width:
                    break
                active, state = active[more], state[more]
                following = base[state] + letters[start + n][rows[active]]
                go = np.flatnonzero(check[following] == state)
                active, state = active[go], following[go]
                ids = value[state]
                n += 1
            if covered.all():
                continue
            for n in (1, 2, 3, 4):
                alone = np.flatnonzero((wide == n) & ~covered)
                score = now[alone] + self.unknown_score
                better = score > best[start + n][rows[alone]]
                alone, score = rows[alone[better]], score[better]
                best[start + n][alone] = score
                for k in range(1, n + 1):  # byte by byte on the way back
                    piece[start + k][alone] = self.byte_ids[letters[start + k - 1][alone]]
        return self._paths(lengths, piece)

    def _paths(self, lengths: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, rows, steps = lengths.copy(), np.arange(len(lengths)), []
        counts = np.zeros(len(lengths), "i8")
        while len(rows):
            ids = piece[at[rows], rows]
            steps.append((rows, ids))
            counts[rows] += 1
            at[rows] -= self.length[ids]
            rows = rows[at[rows] > 0]
        out, last = np.empty(int(counts.sum()), "i4"), np.cumsum(counts) - 1
        for back, (rows, ids) in enumerate(steps):
            out[last[rows] - back] = ids
        return out, counts

    def best_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best pieces of all texts, one after the other, and the end of each text's ids."""
        texts.validate(full=True)
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        if self.mark != " ":
            marked = pc.replace_substring(marked, " ", self.mark)
        ends = np.frombuffer(marked.buffers()[1], "i8")[marked.offset : marked.offset + len(marked) + 1]
        size = int(ends[-1])
        if not size:
            return np.zeros(0, "i4"), np.zeros(len(texts), "i8")
        text = np.frombuffer(marked.buffers()[2], "u1")[:size]
        cut = np.ones(size + 1, bool)
        cut[1:-1] = ~self.joined.ravel()[text[:-1].astype("u2") << 8 | text[1:]]
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        parts = _binary(text, cuts).dictionary_encode()
        solved = self.solve(parts.dictionary).take(parts.indices)
        last = np.frombuffer(solved.buffers()[1], "i8")[np.searchsorted(cuts, ends[1:])]
        return np.frombuffer(solved.buffers()[2], "<i4"), last // 4

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """int32 ids of each text's best pieces."""
        ids, ends = self.best_pieces(pa.array(texts, pa.large_string()))
        return np.split(ids, ends)[: len(texts)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; NULL counts as empty."""
        # The marker that begins a text is not part of it: first pieces are taken from the second half.
        pieces = pa.array(self.text_of + [t.removeprefix(b" ") for t in self.text_of], pa.large_binary())
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        flat = ids.flatten().to_numpy().copy()
        flat[(ends - lengths)[lengths > 0]] += len(self.text_of)
        found = pa.LargeListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int64()), pieces.take(pa.array(flat)))
        texts = pc.binary_join(found, pa.scalar(b"", pa.large_binary()))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some bytes are no valid UTF-8
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _binary(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The content's bytes, cut at the offsets."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(content)])


@cache
def load(model: bytes) -> Unigram:
    """The encoder of a SentencePiece model file, built once and sent to the executors as it is."""
    return Unigram(model)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined until their texts have TOGETHER bytes: the more texts, the more words they share."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.set_column(1, "text", batch.column("text").cast(pa.large_string())))
        size += batch.nbytes
        if size >= TOGETHER:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids of the best pieces of each text; NULL and empty texts have none.

    `model` is a SentencePiece model file; its scores are taken as log scores.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids, ends = shipped.value.best_pieces(group.column("text"))
            starts = np.concatenate(([0], ends))
            for at in range(0, len(ends), ROWS):
                places = starts[at : at + ROWS + 1]
                own = pa.ListArray.from_arrays(pa.array(places - places[0], pa.int32()), pa.array(ids[places[0] : places[-1]]))
                yield pa.RecordBatch.from_arrays([group.column("doc_id")[at : at + ROWS], own], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and the text they stand for: markers become spaces, byte pieces their bytes.

    Bytes that are no valid UTF-8 become U+FFFD. NULL ids give an empty text.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram = shipped.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), unigram.decode(batch.column("ids"))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
