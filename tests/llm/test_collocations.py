"""Phrases against a plain count of all word sequences. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from souk.llm import collocations
from souk.session import prepare

LOWER = {i: i + 32 for i in range(65, 91)}
ODD = [None, "", " ", ".", "a", "A b", "b.a", "A\tb  c,\x0bd\re", "É é ÀB àb", "日本 語。 日本 語", "x" * 3000, "a a a a a a a", "a|b $ \x00 c",
       "last word", "first. word", "and or\nand or"]


def plain(rows, least, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= f[p[i : i + k]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, total[lang], -score)
                for n, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top", "batch"), [(3, 40, 1000), (9, 5000, 7), (1, 5000, 1)])
def test_equals_plain_count(spark, monkeypatch, least, top, batch):
    prepare(spark)
    monkeypatch.setattr(collocations, "SLICE", 512)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rnd = random.Random(2)
    words = ["and", "or", "New", "york", "the", "É", "|", "x1"]
    made = ["".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", ". ", "\n", "\t"]) for _ in range(rnd.randint(1, 60)))
            for _ in range(90)]
    rows = [(rnd.choice(["en", "fr", None, "und"]), t) for t in ODD + made + made[:5] * 4]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = collocations.collocations(docs, least, top)
    assert sorted(map(tuple, got.collect())) == plain(rows, least, top)
    prepare(spark)


def test_tables_without_words(spark):
    prepare(spark)
    docs = spark.createDataFrame([(None, None), ("en", " .")], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0
