"""Requests on shared stock against a plain walk in their order. All requests are made up."""

from __future__ import annotations

import random

import pytest

from souk.operators import firstcome
from souk.session import prepare

REQUESTS = "order_id string, seq bigint, creates boolean, items array<struct<item_id string, quantity double>>"


def walk(requests, holdings, stock):
    left, orders, out = dict(stock), {o: dict(lines) for o, lines in holdings.items()}, {}
    for order, seq, creates, items in sorted(requests, key=lambda r: (r[1], r[0])):
        wanted = None if items is None else {}
        for item, quantity in items or []:
            wanted[item] = wanted.get(item, 0) + quantity
        own = {} if creates else orders.get(order)
        if own is None:
            verdict = "unknown_order"
        elif wanted is not None and set(own) - set(wanted):
            verdict = "missing_line"
        elif any(i not in left or (i not in own or q > own[i]) and q - own.get(i, 0) > left[i] for i, q in (wanted or {}).items()):
            verdict = "out_of_stock"
        else:
            verdict = "accepted"
            for item, quantity in (wanted or {}).items():
                left[item] -= quantity - own.get(item, 0)
            orders[order] = own if wanted is None else wanted
        out[order, seq] = verdict
    return out


def settled(spark, requests, holdings, stock):
    prepare(spark)
    lines = [(o, i, q) for o, own in holdings.items() for i, q in (own or {None: None}).items()]
    rows = firstcome.settle(
        spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(lines, "order_id string, item_id string, quantity int"),
        spark.createDataFrame(list(stock.items()), "item_id string, stock int")).collect()
    assert len(rows) == len(requests)
    return {(r["order_id"], r["seq"]): r["verdict"] for r in rows}


def test_first_come_not_running_sum(spark):
    asked = [(f"o{n}", n, True, [("x", q)]) for n, q in enumerate([4.0, 3.0, 1.0])]
    assert list(settled(spark, asked, {}, {"x": 5}).values()).count("accepted") == 2
    assert settled(spark, asked, {}, {"x": 5}) == walk(asked, {}, {"x": 5})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_requests_equal_walk(spark, monkeypatch, seed):
    monkeypatch.setattr(firstcome, "STRETCH", 20)
    rnd = random.Random(seed)
    items = [f"i{n}" for n in range(8)]
    # One item is in every third request.
    stock = {i: rnd.randint(0, 9) for i in items} | {"i0": 25}

    def wanted(own=()):
        chosen = set(rnd.sample(items, rnd.randint(1, 2))) | {i for i in own if rnd.random() < 0.95}
        if rnd.random() < 0.33:
            chosen.add("i0")
        return [(i, float(rnd.randint(0, 3))) for i in sorted(chosen)] + ([("unknown", 0.0)] if rnd.random() < 0.03 else [])

    holdings = {f"old{n}": {i: rnd.randint(0, 3) for i in rnd.sample(items, rnd.randint(0, 3))} for n in range(12)}
    requests, made = [], {}
    for seq in range(160):
        if seq % 2:
            own = wanted()
            made[f"new{seq}"] = dict(own)
            requests.append((f"new{seq}", seq, True, own))
        else:
            order = rnd.choice([*holdings, *made, "nowhere", "new151"])
            own = {**holdings, **made}.get(order, {})
            requests.append((order, seq, False, None if rnd.random() < 0.2 else wanted(own)))
    want = walk(requests, holdings, stock)
    assert {"accepted", "unknown_order", "missing_line", "out_of_stock"} == set(want.values())
    assert settled(spark, requests, holdings, stock) == want


def test_all_or_nothing_and_lines_of_one_item(spark):
    asked = [("a", 1, True, [("x", 2.0), ("y", 5.0)]),  # too few of y: x is not taken either
             ("b", 2, True, [("x", 2.0)]), ("c", 3, True, [("unknown", 0.0)]), ("d", 4, True, [("x", 0.0)]),
             ("e", 5, True, [("y", 3.0), ("y", 3.0)])]
    got = settled(spark, asked, {}, {"x": 2, "y": 4})
    assert got == walk(asked, {}, {"x": 2, "y": 4})
    assert [o for (o, _), verdict in sorted(got.items()) if verdict == "accepted"] == ["b", "d"]


def test_nothing_asked(spark):
    assert settled(spark, [], {"o": {"x": 1}}, {"x": 1}) == {}
