"""Written change tables keep the declared constraints: no violation appears
that the original tables did not already have."""

from __future__ import annotations

import json
import os

from souk.plans import apply
from support import data_root


def _overlay(src, changed, dst):
    """A folder view: changed tables from dst, the rest linked from src."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        table = name.removesuffix(".parquet")
        path = os.path.join(dst, name)
        if table in changed:
            os.symlink(changed[table], path)
        elif not os.path.exists(path):
            os.symlink(os.path.join(src, name), path)


def test_tag_changes_are_idempotent(spark, tmp_path):
    root = data_root("sf0.01")
    first = apply.apply_tag_changes(spark, root, str(tmp_path / "once"))
    view = str(tmp_path / "view")
    _overlay(root, first, view)
    second = apply.apply_tag_changes(spark, view, str(tmp_path / "twice"))
    a = {tuple(r) for r in spark.read.parquet(first["listing_tags"]).collect()}
    b = {tuple(r) for r in spark.read.parquet(second["listing_tags"]).collect()}
    assert a == b


def test_orders_move_stock_into_lines(spark, tmp_path):
    root = data_root("sf0.01")
    first = apply.apply_direct_orders(spark, root, str(tmp_path / "once"))
    again = apply.apply_direct_orders(spark, root, str(tmp_path / "twice"))
    for name in ("order_headers", "order_lines", "listings"):
        a, b = spark.read.parquet(first[name]), spark.read.parquet(again[name])
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()

    def units(listings, lines):
        return (spark.read.parquet(listings).agg({"quantity_available": "sum"}).first()[0]
                + spark.read.parquet(lines).agg({"quantity": "sum"}).first()[0])

    stored = [os.path.join(root, f"{name}.parquet") for name in ("listings", "order_lines", "order_headers")]
    assert units(first["listings"], first["order_lines"]) == units(*stored[:2])
    headers = spark.read.parquet(first["order_headers"])
    new = headers.join(spark.read.parquet(stored[2]), "order_id", "left_anti")
    assert new.count() > 0 and new.filter("status != 'pending' or order_name != concat('order-', order_id)").isEmpty()
    assert spark.read.parquet(first["listings"]).filter("quantity_available < 0").isEmpty()


def test_every_listing_request_and_draft_is_written_or_quarantined(spark, tmp_path):
    root = data_root("sf0.01")
    # Made-up requests: a stock and a price too large to store, and a draft without a title.
    category = spark.read.parquet(os.path.join(root, "categories.parquet")).first()["category_name"]
    bodies = [("/items", {"itemName": "chair", "price": 5, "quantityAvailable": 2e12}), ("/items", {"itemName": "chair", "price": 5, "quantityAvailable": 2}),
              ("/v1/agent/accept", {"category": category, "suggestedPrice": 5}), ("/v1/agent/accept", {"title": "x", "category": category, "suggestedPrice": 1e15})]
    log = spark.read.parquet(os.path.join(root, "api_requests.parquet"))
    made = spark.createDataFrame([(f"made{n}", n, "POST", route, "u", json.dumps(body)) for n, (route, body) in enumerate(bodies)],
                                 "request_id string, seq bigint, method string, route string, user_id string, body string")
    made = made.selectExpr("request_id", "seq", "timestamp'2024-01-01' as ts", "timestamp'2024-01-01' as logged_at", "user_id", "method", "route",
                           "cast(null as string) as path_id", "body")
    made.unionByName(log).write.parquet(str(tmp_path / "log"))
    view = str(tmp_path / "view")
    _overlay(root, {"api_requests": str(tmp_path / "log")}, view)
    old = spark.read.parquet(os.path.join(root, "listings.parquet")).count()
    for job, quarantine, routes in ((apply.apply_listing_ingest, "listing_request_quarantine", "route in ('/items', '/v2/items')"),
                                    (apply.apply_published_drafts, "draft_quarantine", "route = '/v1/agent/accept'")):
        written = job(spark, view, str(tmp_path / quarantine))
        refused = spark.read.parquet(written[quarantine])
        asked = made.unionByName(log).filter(f"method = 'POST' and {routes}").select("request_id").distinct().count()
        assert spark.read.parquet(written["listings"]).count() - old + refused.count() == asked
        reasons = {r["request_id"]: r["reason"] for r in refused.filter("request_id like 'made%'").collect()}
        assert reasons == ({"made0": "unstorable"} if "listing" in quarantine else {"made2": "no_title", "made3": "unstorable"})
