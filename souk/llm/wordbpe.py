"""Token ids of a lower-casing word BPE, equal to the tokenizer library's and several times faster.

The vocabulary file describes words whose last symbol carries an end mark. Texts
are normalised and split into words as the file prescribes, each distinct word is
merged once by a byte-pair encoder, and its ids are remembered in the worker.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

END = "</w>"
REMEMBERED_WORDS = 200_000

_WIDE_SPACE = regex.compile(r"[^\S ]")
#: Everything that is a word of its own besides runs of letters.
_APART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
#: Marks that stand alone after a run of letters.
_SINGLE = frozenset(".,;:!?|)")


def _words(chunk: str) -> list[str]:
    return [w for w in _APART.sub(r" \g<0> ", _WIDE_SPACE.sub(" ", chunk)).split(" ") if w]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordBpe:
    """`encode(texts)` gives one little-endian uint16 buffer of ids per text."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        if model["end_of_word_suffix"] != END or len(model["vocab"]) > 1 << 16:
            raise ValueError("expected a word BPE with end marks and at most 65,536 ids")
        self.library = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        symbols = _byte_of_symbol()

        def raw(piece: str) -> bytes:
            stem = piece.removesuffix(END)
            return bytes(symbols[c] for c in stem) + b" " * (stem != piece)

        # A space stands for the end mark: no word holds one, and it must join its byte before any other merge.
        ranks = {bytes([b]): b for b in range(256)}
        ranks |= {bytes([b]) + b" ": 256 + b for b in range(256)}
        for left, right in model["merges"]:
            ranks.setdefault(raw(left) + raw(right), len(ranks))
        self.merger = tiktoken.Encoding("words", pat_str=r"\S+\s", mergeable_ranks=ranks, special_tokens={})
        self.id_of_rank = np.zeros(len(ranks), "<u2")
        self.ends_word = np.zeros(len(ranks), bool)
        for piece, i in model["vocab"].items():
            if piece not in self.special and (rank := ranks.get(raw(piece))) is not None:
                self.id_of_rank[rank] = i
                self.ends_word[rank] = piece.endswith(END)
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        words = [
            [c] if c.isalpha() else [c[:-1], c[-1]] if c[:-1].isalpha() and c[-1] in _SINGLE else _words(c)
            for c in chunks
        ]
        ranks = self.merger.encode_to_numpy(" ".join(chain.from_iterable(words)) + " ", disallowed_special=())
        ids = self.id_of_rank[ranks].tobytes()
        ends = np.concatenate(([0], (np.flatnonzero(self.ends_word[ranks]) + 1) * 2))
        ends = ends[np.cumsum([0, *map(len, words)])].tolist()
        self.known.update(zip(chunks, [ids[a:b] for a, b in zip(ends, ends[1:])], strict=True))

    def _chunks(self, text: str) -> list[str]:
        """Parts of the text between spaces and line ends; no word reaches across them."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = [[] if any(s in t for s in self.special) else self._chunks(t) for t in texts]
        chunks = list(chain.from_iterable(split))
        ids = list(map(known.get, chunks))
        unseen = [i for i, found in enumerate(ids) if found is None]
        if unseen:
            self._learn(list({chunks[i] for i in unseen}))
            for i in unseen:
                ids[i] = known[chunks[i]]
        out, start = [], 0
        for text, own in zip(texts, split, strict=True):
            out.append(b"".join(ids[start : start + len(own)]) if own else self._by_library(text))
            start += len(own)
        return out

    def _by_library(self, text: str) -> bytes:
        """For texts in which marks of special tokens are written out."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u2").tobytes()


_LOADED: dict[int, WordBpe] = {}


def word_bpe(vocabulary: str) -> WordBpe:
    """One encoder per worker process and vocabulary."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED[key] = WordBpe(vocabulary)
    return _LOADED[key]
