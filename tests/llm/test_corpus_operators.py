"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, vectors and addresses are made up for these tests; some are deliberately odd.
"""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from souk.llm import licences, packing, quality, queries, shards, simhash, token_counts, topk, toxicity, unigram, url_filter
from souk.session import prepare, stored, work_dir

ODD = [None, "", " ", "\n\n", "one", "a b c d e f " * 5, "Don't!!! ÀÉ ß 日本語 🎉\tx\x0by", "same line\nsame line\nother",
       "Σίσυφος ½ <|endoftext|> end", "x" * 5000, "  two  spaces ", "a b c d e f " * 5]


def _texts(n=60):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeéü", k=rnd.randint(1, 7))) for _ in range(80)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(1, 400))) for _ in range(n)]
    return ODD + made + [made[0] + " more", made[1], made[1]]


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    # Columns that the operators make themselves, with other content.
    rows = [(i, t, f"s{i % 3}", "clash", -1.0) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard string, score double")


def test_quality_measures(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality.judge(docs, keep_text=True).collect():
        text = row["text"] or ""
        words = word.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if word.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[m] for m in quality.MEASURES) == want, row["doc_id"]


def test_bad_host_takes_its_documents(spark):
    rows = [("bad", i % 10 != 0) for i in range(200)] + [("tiny", True)] + [("good", i % 20 == 0) for i in range(200)]
    rows += [(f"h{i}", False) for i in range(20)] + [(None, True)]
    judged = spark.createDataFrame(rows, "source string, base_failed boolean")
    refused = quality.worse_hosts(judged, "source").filter(F.col("host_failure_rate") > quality.WORST_RATE)
    assert [r["source"] for r in refused.collect()] == ["bad"]


def test_worse_hosts_have_narrower_limits(spark):
    # Made-up texts: the same one with a few symbols comes from a clean host, from one that often fails and from none.
    words = [f"word{i}" for i in range(50)]
    plain, noisy, border = " ".join(words), "### ".join(words), " ".join(words) + " word #|$"
    rows = [("clean", plain, True)] * 60 + [(f"h{i}", plain, True) for i in range(5) for _ in range(40)]
    rows += [("worse", plain, True)] * 60 + [("worse", noisy, False)] * 30
    rows += [("clean", border, True), ("worse", border, False), (None, border, True)]
    judged = quality.judge(spark.createDataFrame(rows, "source string, text string, want boolean"))
    assert judged.filter("kept != want or base_failed").count() == 0


def test_symbols_fail_texts_and_hosts(spark):
    # Made-up texts: plain words, the same with symbols after each, and with one symbol among ten or eleven words.
    words = [f"word{i}" for i in range(20)]
    plain, noisy = " ".join(words), "### ".join(words)
    rows = [(f"h{h}", plain, True) for h in range(20) for _ in range(5)]
    rows += [("h0", noisy, False), ("h1", " ".join(words[:10]) + "$", True), ("h2", " ".join(words[:10]) + "$|", False)]
    rows += [("noise", noisy, False)] * 60 + [("noise", plain, False)]
    judged = quality.judge(spark.createDataFrame(rows, "source string, text string, want boolean"))
    assert judged.filter("kept != want or base_failed").count() == 0


def test_shards_hold_equal_texts_together(docs):
    rows = shards.shard_documents(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(_texts())))
    of_text, slots, size = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        of_text[_texts()[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.15 * min(size.values())


def test_best_fit_takes_tightest_room():
    rnd = np.random.default_rng(5)
    sizes = rnd.integers(1, 60, 1500)
    bins, rooms = shards.best_fit(sizes, 100), []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            rooms.append(100)
        b = min(fits)[1] if fits else len(rooms) - 1
        rooms[b] -= sizes[i]
        assert bins[i] == b


def test_packing_equals_tokenizer_and_fills_sequences(docs, tokenizers_folder):
    path = tokenizers_folder / "word_bpe_49k.json"
    rows = packing.pack_documents(docs, path.read_text("utf-8"), limit=64).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u2").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    library = Tokenizer.from_file(str(path))
    for i, text in enumerate(_texts()):
        got = [x for _, part in sorted(ids[i].items()) for x in part]
        assert got == library.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    # No packing can need fewer than all tokens divided by the limit, and there are few short pieces here.
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 64 + 1


def test_near_copies_equal_all_pairs(docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs, radius=6).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:  # smallest reachable id by repeated comparison of all pairs
        group = {i: min(group[j] for j in rows if (prints[i] ^ prints[j]).bit_count() <= 6) for i in rows}
    assert {i: r["component_id"] for i, r in rows.items()} == group
    kept = simhash.keep_first(docs, radius=6).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group.values()))


def test_chains_of_links(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in simhash.components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {501: 500}


def test_nearest_vectors_equal_brute_force(spark):
    prepare(spark)
    rnd = np.random.default_rng(2)
    vectors = [v.tolist() for v in rnd.normal(size=(400, 8))] + [[1.0] * 8] * 60 + [[0.5, None], [float("nan")] * 8, None]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    whole = topk.scaled_vectors(frame, "vec_id", "embedding", 64)
    got = defaultdict(list)
    for r in topk.nearest_vectors(whole, whole.filter("id % 7 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["id"]))
    ints = np.floor(np.array(vectors[:460]) * 64).astype(int)
    assert set(got) == set(range(0, 460, 7))
    for q, found in got.items():
        scores = ints @ ints[q]
        assert found == [(scores[i], i) for i in sorted(set(range(460)) - {q}, key=lambda i: (-scores[i], i))[:5]]


def test_url_verdicts(spark):
    urls = ["http://www.Shop.example.com/a/?utm_source=x", "https://shop.example.com/a", "http://x.example.org/es/1",
            "http://example.org/fr", "http://a.com/de/2", "notexample.org/es/", None, "http://shop.example.com/a?id=1", "x://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("http://shop.example.com/a#top",), (None,)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in queries.page_verdicts(pages, listed).collect()}
    assert got == {
        0: ("www.shop.example.com", "/a/", None, "block"), 1: ("shop.example.com", "/a", None, "block"),
        2: ("x.example.org", "/es/1", "example.org/es/", "block"), 3: ("example.org", "/fr", "org/", "allow"),
        4: ("a.com", "/de/2", "com/de/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("shop.example.com", "/a", None, "allow"), 8: ("", "", None, "allow")}
    many = spark.range(3000).select(F.concat(F.lit("http://h/"), "id").alias("url"), F.col("id").alias("page_id"))
    odd = url_filter.judge_urls(many, many.filter("page_id % 2 = 1").select("url"), [])
    assert odd.filter((F.col("page_id") % 2 == 1) != (F.col("verdict") == "block")).count() == 0


def test_token_files(docs, spark, tokenizers_folder):
    table = stored(docs.withColumn("file", F.lit("clash")).withColumn("row", F.lit("clash")), "docs")
    ranks = queries.byte_ranks(tokenizers_folder / "byte_bpe_50k.tiktoken")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.document_tokens(table, ranks, work_dir(spark, "tokens"), 7).collect()}
    encoder = token_counts._encoder(ranks)
    assert got == {i: len(encoder.encode_ordinary(t or "")) for i, t in enumerate(_texts())}
    empty = stored(docs.filter("doc_id < 0"), "docs")
    assert token_counts.document_tokens(empty, ranks, work_dir(spark, "tokens")).collect() == []


def test_token_counts_when_the_table_is_split_anew(docs, spark, tokenizers_folder):
    table = stored(docs.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id"))).coalesce(1), "docs")
    ranks = queries.byte_ranks(tokenizers_folder / "byte_bpe_50k.tiktoken")
    counted = token_counts.document_tokens(table, ranks, work_dir(spark, "tokens"), 7)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {r["doc_id"]: r["n_tokens"] for r in counted.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    encoder = token_counts._encoder(ranks)
    assert got == {None if i == 3 else i: len(encoder.encode_ordinary(t or "")) for i, t in enumerate(_texts())}


def test_blocks_are_joined(docs, spark, tokenizers_folder):
    ranks, folder = queries.byte_ranks(tokenizers_folder / "byte_bpe_50k.tiktoken"), work_dir(spark, "tokens")
    token_counts.write_token_files(stored(docs, "docs"), ranks, folder)
    small, large = (token_counts.count_tokens(spark, folder, len(ranks), n) for n in (64, 1 << 18))
    assert sorted(small.collect()) == sorted(large.collect())


def test_pieces_round_trip_and_are_the_best(docs, tokenizers_folder):
    model = (tokenizers_folder / "piece_bpe_32k.model").read_bytes()
    for r in unigram.decode(unigram.encode(docs, model), model).collect():
        assert r["text"] == (_texts()[r["doc_id"]] or "")
    encoder = unigram.load(model)
    pieces = {p: i for i, p in enumerate(encoder.text_of) if p and encoder.byte_ids[p[0]] != i}
    for word in ("tokenization", "unbelievable", "Straße"):
        text = (" " + word).encode()
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max((best[a] + encoder.score[pieces[text[a:end]]] for a in range(end) if text[a:end] in pieces), default=-np.inf)
        ids = np.frombuffer(encoder.encode([word])[0], "<i4")
        assert encoder.score[ids].sum() == best[-1]


def test_texts_are_cut_where_no_piece_reaches(tokenizers_folder, monkeypatch):
    encoder, solved = unigram.Unigram((tokenizers_folder / "piece_bpe_32k.model").read_bytes()), []
    solve = encoder.solve
    monkeypatch.setattr(encoder, "solve", lambda parts: solved.extend(parts.to_pylist()) or solve(parts))
    line = "alpha,beta\ngamma,日本語\n"  # made up: a long text without any space
    ids = np.concatenate(encoder.encode([line * 20_000, "", line]))
    assert b"".join(encoder.text_of[i] for i in ids[:400]).decode("utf-8", "ignore").startswith(" " + line * 3)
    assert len(solved) == len(set(solved)) < 20 and max(map(len, solved)) < 20


@pytest.mark.parametrize("marker", ["▁", "▁a"])
def test_best_pieces_of_a_small_model(marker):
    """Against all segmentations; one model has to spell the marker in bytes."""
    proto = sentencepiece_model_pb2.ModelProto()
    scored = {marker: -2.5, "a": -2.0, "b": -3.0, "ab": -4.25, "ba": -4.5, "aba": -6.125, "é": -3.5, "▁b": -5.75, "▁▁": -3.0}
    for i in range(256):
        proto.pieces.add(piece=f"<0x{i:02X}>", score=0, type=unigram.BYTE)
    for piece, score in scored.items():
        proto.pieces.add(piece=piece, score=score, type=unigram.NORMAL)
    encoder = unigram.Unigram(proto.SerializeToString())
    ids = {p: 256 + i for i, p in enumerate(scored)}

    def best(text):
        found = [(0.0, [])]
        for end in range(1, len(text) + 1):
            ways = [(found[a][0] + scored[text[a:end]], found[a][1] + [ids[text[a:end]]]) for a in range(end) if text[a:end] in ids]
            if text[end - 1] not in ids:
                ways.append((found[end - 1][0] + min(scored.values()) - unigram.UNKNOWN_PENALTY, found[end - 1][1] + list(text[end - 1].encode())))
            found.append(max(ways, key=lambda way: way[0]))
        return found[-1][1]

    rnd = random.Random(5)
    texts = ["", " "] + ["".join(rnd.choices("aab é日,", k=rnd.randint(1, 12))) for _ in range(300)]
    for text, got in zip(texts, encoder.encode(texts), strict=True):
        assert got.tolist() == (best("▁" + text.replace(" ", "▁")) if text else []), text


def test_licences(spark):
    mit = (licences.FOLDER / "MIT.txt").read_text("utf-8")
    rows = [(1, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 Someone").replace("SUBLICENSE", "sub-licence")),
            (2, "Some text.\nreleased under the MIT Licence\n"), (3, "MIT"), (4, None), (5, ""), (6, mit + " not")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"), licences.known_licences(spark))
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in found.collect()) == [(1, 0, "MIT"), (2, 2, "MIT")]


def test_common_licences_in_any_layout(spark):
    want, rows = {}, []

    def add(licence, text):
        want[len(rows)] = licence
        rows.append((len(rows), text))

    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
                 "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "Unlicense"):
        text = (licences.FOLDER / f"{name}.txt").read_text("utf-8")
        add(name, text)
        if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"):
            for width in range(50, 100, 3):
                add(name, "\n\n".join(textwrap.fill(p, width) if "opyright (c)" not in p else p for p in re.split(r"\n\s*\n", text)))
    mit = (licences.FOLDER / "MIT.txt").read_text("utf-8").partition("\n")[2]
    add("MIT", "The MIT License (MIT)\n" + mit)
    add("MIT", mit)
    for licence, line in (("MIT", "Licensed under the MIT License"), ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
                          ("MPL-2.0", "This project is licensed under the terms of the Mozilla Public License 2.0.")):
        add(licence, line)
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"), licences.known_licences(spark))
    assert {r["doc_id"]: r["licence"] for r in found.filter("line = 0").collect()} == want


def test_toxicity_on_held_out_texts(spark):
    prepare(spark)
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rnd.choices(words, k=60)
        if i % 4 == 0:  # an invented insult with changing endings
            text[rnd.randrange(60)] = "zorkel" + rnd.choice(["", "s", "ing", "!"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(made.select("doc_id", "text"), made.filter("doc_id % 3 > 0").select("doc_id", "toxic"))
    got = model.score(made).collect()
    assert len(got) == 902 and all(0 <= r["score"] <= 1 for r in got)
    assert sum(r["predicted"] != r["toxic"] for r in got if r["toxic"] is not None and r["doc_id"] % 3 == 0) <= 6


def test_empty_tables(docs, spark, tokenizers_folder):
    none = docs.filter("doc_id < 0")
    vocabulary = (tokenizers_folder / "word_bpe_49k.json").read_text("utf-8")
    for made in (quality.judge(none), shards.shard_documents(none), packing.pack_documents(none, vocabulary),
                 simhash.near_duplicates(none), simhash.keep_first(none), licences.find_licences(none, licences.known_licences(spark)),
                 toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id bigint, toxic int")).score(none)):
        assert made.count() == 0
    vectors = spark.createDataFrame([], "id bigint, v array<bigint>")
    assert topk.nearest_vectors(vectors, vectors, 3).count() == 0
