"""Order changes of all kinds against a plain walk, and the tables written from them. All requests are made up."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from souk.operators import orderlog
from souk.plans import apply
from souk.session import prepare
from souk.sources.publishing import LISTS, publish, published_tables
from souk.sources.schemas import SCHEMAS
from support import data_root

ORDER = {"orderName": "n", "sellerId": "s", "documentCurrencyCode": "aud", "pricingCurrencyCode": "aud", "taxCurrencyCode": "aud",
         "requestedInvoiceCurrencyCode": "aud", "paymentMethodCode": "visa", "destinationCountryCode": "AU", "accountingCost": 1}


def direct(lines, **fields):
    return "POST", "/orders", None, "b", ORDER | {"orderLines": [{"itemID": i, "quantity": q, "priceAtPurchase": p} for i, q, p in lines]} | fields


def paid(order, lines, event="", **session):
    items = [{"quantity": q, "price": {"unit_amount": p, "product": {"metadata": {"item_id": i}}}} for i, q, p in lines]
    session = {"metadata": {"type": "order", "orderId": order, "buyerId": "b", "sellerId": "s"}, "payment_status": "paid", "line_items": {"data": items}} | session
    return "POST", "/webhook", None, None, {"id": event or f"event {order}", "type": "checkout.session.completed", "data": {"object": session}}


def amend(order, lines, user="b", **fields):
    items = {} if lines is None else {"items": [{"itemId": i, "quantity": q, "priceAtPurchase": p} for i, q, p in lines]}
    return "PUT", "/orders/{orderId}", order, user, items | fields


def tables(spark, requests, holdings, stock):
    """Log, headers, lines, listings and accounts; every stored order is between b and s."""
    prepare(spark)

    def typed(name, rows):
        fields = [f.name for f in SCHEMAS[name].fields]
        made = spark.createDataFrame([json.dumps(r) for r in rows], "string").select(F.from_json("value", SCHEMAS[name]).alias("r"))
        return made.select(*[f"r.{f}" for f in fields])

    log = [{"request_id": f"r{n}", "seq": n, "ts": "2024-05-01T00:00:00Z", "logged_at": "2024-05-01T00:00:00Z", "method": method, "route": route,
            "path_id": path, "user_id": user, "body": body if isinstance(body, str) else json.dumps(body)}
           for n, (method, route, path, user, body) in enumerate(requests)]
    headers = [{"order_id": o, "buyer_id": "b", "seller_id": "s", "issue_date": "2024-01-01", "total_order_item_cost": 7} for o in holdings]
    lines = [{"line_id": f"{o} {i}", "order_id": o, "item_id": i, "quantity": q, "price_at_purchase": 1, "tax_percent_per": 0, "tax_percent_total": 10}
             for o, own in holdings.items() for i, q in own.items()]
    listings = [{"item_id": i, "seller_id": "s", "item_name": i, "price": 1, "quantity_available": q} for i, q in stock.items()]
    return (typed("api_requests", log), typed("order_headers", headers), typed("order_lines", lines), typed("listings", listings),
            typed("accounts", [{"user_id": "s", "email": "s@x", "saved": [], "subscription_tier": "pro"}]))


def decided(log, headers, lines, listings):
    changes = [orderlog.direct_changes(log, listings), orderlog.paid_changes(log), orderlog.amendments(log)]
    return orderlog.decide(changes, headers, lines, listings)


def test_bad_requests_refuse_only_themselves(spark):
    requests = [
        amend("o", None, accountingCost="free"), amend("o", [("x", -100, 1)]), amend("o", [("x", 0.5, 1)]), amend("o", [("x", 1, 1), ("x", 2, 1)]),
        ("PUT", "/orders/{orderId}", "o", "b", {"items": [{"quantity": 1, "priceAtPurchase": 1}]}), ("PUT", "/orders/{orderId}", "o", "b", "{"),
        amend("o", [("x", 3, 2), ("gone", 0, 1)]), amend("o", [("x", 3, 2)], user="stranger"), amend("later", None, user="stranger"),
        amend("o", [("x", 3, 2)], accountingCost=None, status="paid"), amend("o", [("y", 1, 1)]), amend("o", None, accountingCost=2),
        paid("p", [("unknown", None, 100)]), paid("later", [("x", 1, 150)], event="twice"), paid("later2", [("x", 1, 150)], event="twice"),
        amend("later", None, user="stranger"), amend("later", [("x", 0, 1.5)], user="s"), paid("o", [("y", 1, 100)]), paid("q", [("y", 1, 100)], payment_status="unpaid"),
        direct([("y", 0.5, 1)]), direct([("y", 1, 1e13)]), direct([("y", 2, 3)]), direct([("y", 1, 3)]),
    ]
    log, headers, lines, listings, accounts = tables(spark, requests, {"o": {"x": 1}}, {"x": 3, "y": 2})
    done = decided(log, headers, lines, listings)
    got = [r["reason"] for r in done.orderBy("seq").collect()]
    assert got == ["invalid", "invalid", "invalid", "invalid", "invalid", "bad_json", "out_of_stock", "not_party", "unknown_order", None, "missing_line", None,
                   "out_of_stock", None, "not_party", None, "duplicate_order", "unpaid", "unstorable", "unstorable", None, "out_of_stock"]
    moved = {r["item_id"]: tuple(r)[1:] for r in orderlog.stock_movements(done, lines, listings).collect()}
    assert moved == {"x": (3, 0, 1, 1, 1), "y": (2, 2, 0, 0, 0)}
    after = orderlog.resulting_tables(done, headers, lines, listings, accounts)
    header = {r["order_id"]: r for r in after["order_headers"].collect()}
    assert len(header) == 3 and header["o"]["status"] == "paid" and header["o"]["total_order_item_cost"] == 6 and header["o"]["accounting_cost"] == 2
    assert abs(float(header["o"]["total_cost"]) - (6 + 6 / 11 + 6 * 0.014 + 2)) < 1e-5
    sale = header["later"]
    assert (sale["items_subtotal"], sale["seller_tier_at_sale"], sale["total_order_item_cost"]) == (1.5, "pro", 0) and sale["order_name"] == "order-later"
    assert sorted((r["order_id"], r["item_id"], r["quantity"]) for r in after["order_lines"].collect() if r["order_id"] in ("o", "later")) == [
        ("later", "x", 0), ("o", "x", 3)]
    assert {r["item_id"]: r["quantity_available"] for r in after["listings"].collect()} == {"x": 1, "y": 0}


@pytest.mark.parametrize("seed", [1, 2])
def test_stock_equals_plain_walk(spark, seed):
    rnd = random.Random(seed)
    stock = {f"i{n}": rnd.randint(0, 15) for n in range(6)} | {"hot": 30}
    holdings = {f"o{n}": {rnd.choice(list(stock)): rnd.randint(1, 3)} for n in range(8)}

    def some(own=()):
        return [(i, rnd.randint(1, 4), 1) for i in sorted({*own, *rnd.sample(list(stock), 1), *(["hot"] if rnd.random() < 0.4 else [])})]

    requests, orders = [], {o: set(own) for o, own in holdings.items()}
    for n in range(120):
        kind = rnd.random()
        if kind < 0.35:
            requests.append(direct(some()))
        elif kind < 0.7:
            wanted = some()
            orders[f"p{n}"] = {i for i, *_ in wanted}
            requests.append(paid(f"p{n}", wanted))
        else:
            order = rnd.choice(list(orders))
            requests.append(amend(order, some(orders[order])))
    left, held, taken = dict(stock), {o: dict(own) for o, own in holdings.items()}, {i: [0, 0, 0] for i in stock}
    for n, (method, route, path, _, body) in enumerate(requests):
        if route == "/orders":
            order, kind, wanted = f"d{n}", 0, {x["itemID"]: x["quantity"] for x in body["orderLines"]}
        elif method == "POST":
            session = body["data"]["object"]
            order, kind = session["metadata"]["orderId"], 1
            wanted = {x["price"]["product"]["metadata"]["item_id"]: x["quantity"] for x in session["line_items"]["data"]}
        else:
            order, kind, wanted = path, 2, {x["itemId"]: x["quantity"] for x in body["items"]}
        own = held.get(order, {} if kind < 2 else None)
        if own is None or set(own) - set(wanted) or any(q - own.get(i, 0) > left[i] and q > own.get(i, 0) for i, q in wanted.items()):
            continue
        for i, q in wanted.items():
            left[i] -= q - own.get(i, 0)
            taken[i][kind] += q - own.get(i, 0)
        held[order] = wanted
    log, headers, lines, listings, accounts = tables(spark, requests, holdings, stock)
    done = decided(log, headers, lines, listings)
    got = {r["item_id"]: (r["opening"], [r["ordered"], r["paid"], r["amended"]], r["closing"])
           for r in orderlog.stock_movements(done, lines, listings).collect()}
    assert got == {i: (stock[i], taken[i], left[i]) for i in stock}
    written = orderlog.resulting_tables(done, headers, lines, listings, accounts)["order_lines"]
    units = written.agg(F.sum("quantity")).first()[0]
    assert units + sum(left.values()) == sum(stock.values()) + sum(q for own in holdings.values() for q in own.values())


def test_tables_appear_together(spark, tmp_path):
    prepare(spark)
    folder = str(tmp_path)
    assert published_tables(spark, folder) == {}
    first = publish(spark, folder, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="divide|DIVIDE"):
        publish(spark, folder, {"a": spark.range(5), "b": spark.range(3).selectExpr("1 / id as x")})
    assert published_tables(spark, folder) == first
    second = publish(spark, folder, {"b": spark.range(7)})
    assert second["a"] == first["a"] and spark.read.parquet(second["b"]).count() == 7
    assert sorted(p.name for p in (tmp_path / LISTS).iterdir() if not p.name.startswith(".")) == ["1", "2"]


def test_order_log_is_written_whole(spark, tmp_path):
    root = data_root("sf0.01")
    written = [apply.apply_order_log(spark, root, str(tmp_path / n)) for n in ("once", "again")]
    one, two = ({n: spark.read.parquet(p) for n, p in w.items()} for w in written)
    for name in one:
        assert one[name].exceptAll(two[name]).isEmpty() and two[name].exceptAll(one[name]).isEmpty()
    assert one["order_lines"].groupBy("order_id", "item_id").count().filter("count > 1 and item_id is not null").isEmpty()
    assert one["order_lines"].join(one["order_headers"], "order_id", "left_anti").isEmpty()
    assert one["order_headers"].filter("seller_payout is not null and status = 'pending' and order_name = concat('order-', order_id)").count() > 0
