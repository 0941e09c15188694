"""Hard negatives against a plain search. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from souk.llm import hard_negatives
from souk.session import prepare

SCHEMA = "id bigint, label int, v array<bigint>, rank string, shard string"


def plain(rows, anchors, positives=5, negatives=5):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b, strict=False))

    out = []
    for own, label, v in anchors:
        others = sorted((-score(v, w), other, lab) for other, lab, w in rows if other != own)
        for minus, positive, _ in [x for x in others if x[2] == label][:positives]:
            fits = [(-s, other) for s, other, lab in others if lab != label and -80 * minus <= -100 * s <= -100 * minus]
            out += [(own, positive, n + 1, other, -minus, s) for n, (s, other) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("shard", [8192, 40])
def test_equals_plain_search(spark, monkeypatch, shard):
    prepare(spark)
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "CELL", 5)
    rnd = np.random.default_rng(4)
    centres = rnd.integers(-30, 30, (4, 6))
    rows = [(i, int(rnd.integers(0, 4)), (centres[i % 4] + rnd.integers(-9, 9, 6)).tolist()) for i in range(200)]
    rows += [(200 + i, i % 3, rows[7][2]) for i in range(60)]  # copies: ties all over
    rows += [(300, 1, []), (301, 9, [1, 2]), (302, 2, [0] * 6)]
    odd = [(400, None, [1] * 6), (401, 1, None), (None, 1, [1] * 6), rows[3], rows[3], (3, 99, [5] * 6)]
    vectors = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd], SCHEMA)
    got = hard_negatives.hard_negatives(vectors, vectors.filter("id % 5 = 0 or id = 301"))
    asked = [r for r in rows if r[0] % 5 == 0 or r[0] == 301]
    assert sorted(map(tuple, got.collect())) == plain(rows, asked)


def test_tables_without_rows(spark):
    prepare(spark)
    one = spark.createDataFrame([(1, 1, [1, 2], "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(one.limit(0), one.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(one, one).count() == 0
