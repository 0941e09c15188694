"""Jobs over one small shop with hand-written results. All rows and requests are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from souk.plans import listings
from souk.session import prepare
from souk.sources.schemas import SCHEMAS
from support import rows_of_spark

ORDER = {"orderName": "n", "sellerId": "s", "documentCurrencyCode": "aud", "pricingCurrencyCode": "aud", "taxCurrencyCode": "aud",
         "requestedInvoiceCurrencyCode": "aud", "paymentMethodCode": "visa", "destinationCountryCode": "AU", "accountingCost": 1}


def _cart(user, item, quantity):
    return user, "POST", "/cart/items", None, {"itemId": item, "quantity": quantity}


def _order(user, *lines):
    return user, "POST", "/orders", None, ORDER | {"orderLines": [{"itemID": i, "quantity": q, "priceAtPurchase": 9} for i, q in lines]}


def _new_item(category, tags):
    return "s", "POST", "/v2/items", None, {"itemName": "x", "price": 1, "quantityAvailable": 1, "categoryName": category, "tags": tags}


def _amend(order, *lines):
    return "b", "PUT", "/orders/{orderId}", order, {"items": [{"itemId": i, "quantity": q, "priceAtPurchase": p} for i, q, p in lines]}


REQUESTS = [  # request r0, r1, ... at minute 0, 1, ...
    _cart("b", "chair", 2), _cart("b", "lamp", 3), _cart("b", "chair", 50), _cart("c", "chair", 1), _cart("c", "desk", 1),
    ("b", "POST", "/vouchers/apply", None, {"code": "THIRD"}),
    ("b", "POST", "/create-checkout-session", None, {}), ("c", "POST", "/create-checkout-session", None, {}),
    ("d", "POST", "/create-checkout-session", None, {}),
    _order("b", ("lamp", 2), ("chair", 1)), _order("b", ("no such item", 1)), _order("c", ("lamp", 1)),
    _new_item("Stools", ["Oak", "new", ""]), _new_item("chairs", ["oak"]), _new_item("", ["lost"]),
    _amend("o", ("chair", 4, 5), ("lamp", 1, 2)), _amend("o", ("lamp", 3, 2)), _amend("unknown", ("lamp", 3, 2)),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    prepare(spark)
    root = str(tmp_path_factory.mktemp("shop"))
    item = {"created_at": "2024-01-01T00:00:00Z", "last_updated": "2024-01-01T00:00:00Z"}
    log = [{"request_id": f"r{n}", "seq": n, "ts": f"2024-12-31T09:{n:02}:00Z", "logged_at": f"2024-12-31T09:{n:02}:00Z", "user_id": user,
            "method": method, "route": route, "path_id": path, "body": json.dumps(body)}
           for n, (user, method, route, path, body) in enumerate(REQUESTS)]
    tables = {
        "api_requests": log,
        "listings": [item | {"item_id": i, "item_name": i.title(), "seller_id": s, "price": p, "quantity_available": 10}
                     for i, s, p in [("chair", "s", 10), ("lamp", "s", 0.45), ("desk", "t", 100)]],
        "accounts": [{"user_id": "s", "email": "s@x", "saved": [], "subscription_tier": "pro"}],
        "vouchers": [{"voucher_id": "v", "code": "THIRD", "discount_percent": 30}, {"voucher_id": "w", "code": "W", "discount_percent": 5, "times_used": 4}],
        "categories": [{"category_id": "1", "category_name": "chairs"}, {"category_id": "2", "category_name": "Tables"}],
        "tags": [{"tag_id": "1", "tag_name": "oak"}],
        "order_headers": [{"order_id": "o", "buyer_id": "b", "seller_id": "s", "issue_date": "2024-01-01"}],
        "order_lines": [{"line_id": "l", "order_id": "o", "item_id": "chair", "quantity": 1, "price_at_purchase": 1,
                         "tax_percent_per": 0, "tax_percent_total": 0}],
    }
    for name, rows in tables.items():
        made = spark.createDataFrame([json.dumps(r) for r in rows], "string").select(F.from_json("value", SCHEMAS[name]).alias("r"))
        made.select("r.*").write.parquet(f"{root}/{name}.parquet")
    return root


def test_new_names_extend_the_vocabulary(spark, shop):
    found = listings.extend_vocabulary(spark, shop).select("dimension", "name", "is_new", F.when(~F.col("is_new"), F.col("id")))
    assert rows_of_spark(found) == [
        ("category", "Tables", False, "2"), ("category", "chairs", False, "1"), ("category", "stools", True, None),
        ("tag", "new", True, None), ("tag", "oak", False, "1"),
    ]
