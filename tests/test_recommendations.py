"""Recommended listings on made-up shops, against counting every pair of request and listing."""

from __future__ import annotations

import random

import pytest

from souk.operators import catalog
from souk.session import prepare

TAGS = [f"t{i:02}" for i in range(14)]


def _shop(n_items: int, n_requests: int, most_tags: int):
    rnd = random.Random(n_items)
    items = {f"i{i:04}": (f"c{i % 2}", {TAGS[0], *rnd.choices(TAGS, k=rnd.randint(0, most_tags))}) for i in range(n_items)}
    requests = {f"r{i:03}": (f"c{rnd.randint(0, 2)}", sorted({TAGS[0], *rnd.choices([*TAGS, "unknown"], k=rnd.randint(0, most_tags))}))
                for i in range(n_requests)}
    return items, requests | {"none": ("c0", []), "again": requests["r000"]}


def _frames(spark, items, requests):
    return (
        spark.createDataFrame([(r, c, t) for r, (c, t) in requests.items()], "request_id string, category_name string, tags array<string>"),
        spark.createDataFrame([(i, i, 1.0, None, c) for i, (c, _) in items.items()],
                              "item_id string, item_name string, price double, image_url string, category_id string"),
        spark.createDataFrame([(i, t) for i, (_, own) in items.items() for t in own], "item_id string, tag_id string"),
        spark.createDataFrame([(t, t) for t in TAGS], "tag_id string, tag_name string"),
        spark.createDataFrame([(c, c) for c in ("c0", "c1", "c2")], "category_id string, category_name string"),
    )


@pytest.mark.parametrize("most_tags", [4, 20])
def test_first_listings_of_every_request(spark, most_tags):
    """With up to 20 draws, requests and listings on both sides of FEW_TAGS meet."""
    prepare(spark)
    items, requests = _shop(150, 40, most_tags)
    expected = set()
    for request, (category, tags) in requests.items():
        shared = sorted((-len(own & set(tags)), i) for i, (c, own) in items.items() if c == category and own & set(tags))
        expected |= {(request, rank, i, -n) for rank, (n, i) in enumerate(shared[:5], 1)}
    got = [(r["request_id"], r["rank"], r["item_id"], r["match_count"])
           for r in catalog.recommend(*_frames(spark, items, requests), k=5).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_requests_never_meet_all_listings_of_a_popular_tag(spark, monkeypatch):
    """Every listing and request has the first tag: what is looked up depends on the requests alone."""
    prepare(spark)
    looked_up, by_subset = [], catalog._by_subset
    monkeypatch.setattr(catalog, "_by_subset", lambda *a: looked_up.append(by_subset(*a)) or looked_up[-1])
    items, requests = _shop(1000, 30, 3)
    catalog.recommend(*_frames(spark, items, requests), k=5)
    subsets = sum(2 ** len(set(tags) & set(TAGS)) - 1 for _, tags in requests.values())
    rows = looked_up[0].collect()
    assert 0 < len(rows) <= subsets and max(len(r["item_ids"]) for r in rows) == 5
