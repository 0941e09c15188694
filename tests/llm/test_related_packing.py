"""Sequences of related documents. All texts are made up for these tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from souk.llm import related_packing
from souk.session import prepare

ODD = [None, "", " ", "one", "Don't!!! ÀÉ ß 日本語 🎉\tx", "word " * 3000, "word " * 3000, "tail"]


@pytest.fixture(scope="module")
def vocabulary(tokenizers_folder):
    return (tokenizers_folder / "word_bpe_49k.json").read_text("utf-8")


def _topic_texts():
    rnd = random.Random(6)
    topics = ["ship harbour sail anchor deck captain", "bread flour oven yeast crust baker", "goal pitch referee striker league keeper"]
    return [(t, " ".join(rnd.choices(words.split() + ["the", "of", "and"], k=rnd.randint(20, 60))))
            for t, words in enumerate(topics) for _ in range(60)]


@pytest.mark.parametrize("shard_docs", [8192, 30])
def test_every_token_has_one_place(spark, vocabulary, monkeypatch, shard_docs):
    prepare(spark)
    monkeypatch.setattr(related_packing, "SHARD_DOCS", shard_docs)
    texts = ODD + [text for _, text in _topic_texts()]
    docs = spark.createDataFrame([(i, t, -1, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, offset int, topic string")
    rows = related_packing.pack_related(docs, vocabulary, limit=256).collect()
    library, own, places = Tokenizer.from_str(vocabulary), defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == r["length"] > 0 and zlib.crc32(ids.astype("<u4").tobytes()) == r["ids_crc32"]
        own[r["doc_id"]].append((r["start"], ids.tolist(), r["doc_tokens"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(own[i])
        assert [x for _, ids, _ in pieces for x in ids] == want
        assert {n for *_, n in pieces} == {len(want)}
        assert [s for s, *_ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces)])[:-1].tolist()
    for sequence in places.values():
        ends = np.cumsum([n for _, n in sorted(sequence)])
        assert [o for o, _ in sorted(sequence)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_windows_hold_related_documents(spark, vocabulary):
    prepare(spark)
    made = _topic_texts()
    random.Random(1).shuffle(made)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(made)], "doc_id bigint, text string")
    topics = defaultdict(set)
    for r in related_packing.pack_related(docs, vocabulary, limit=256).collect():
        topics[r["sequence_id"]].add(made[r["doc_id"]][0])
    mixed = sum(len(t) > 1 for t in topics.values())
    assert mixed <= 4 < len(topics) / 5


def test_ranking_equals_plain_formula():
    rnd = np.random.default_rng(3)
    texts = [rnd.choice(12, rnd.integers(3, 20)).astype("<u2") for _ in range(40)]
    found_in = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=related_packing.TERMS)
    mean = float(np.mean([len(t) for t in texts]))
    shard = related_packing.Shard([t.tobytes() for t in texts], related_packing.Bm25(found_in, 40, mean))
    shard.unused[[4, 5]] = False

    def score(doc):
        total = 0
        for term in set(texts[4].tolist()) & set(doc.tolist()):
            n, often = found_in[term], (doc == term).sum()
            total += np.log(1 + (40 - n + 0.5) / (n + 0.5)) * often * 2.2 / (often + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return total

    got = shard.neighbours(4)
    want = [score(texts[d]) for d in got]
    assert 4 not in got and 5 not in got and len(got) == sum(score(t) > 0 for i, t in enumerate(texts) if i not in (4, 5))
    assert all(a >= b - 1e-4 for a, b in zip(want, want[1:]))


def test_no_documents(spark, vocabulary):
    prepare(spark)
    assert related_packing.pack_related(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).count() == 0
