"""Findings name the row by its own key, whichever column broke a rule."""

from __future__ import annotations

from decimal import Decimal

from souk.operators.quality import constraint_violations
from souk.sources.schemas import SCHEMAS


def _rows(schema, values):
    names = schema.names
    return [tuple(v.get(n) for n in names) for v in values]


def test_row_keys_of_join_based_findings(spark):
    accounts = spark.createDataFrame(_rows(SCHEMAS["accounts"], [
        {"user_id": "u1", "email": "a@x.test", "saved": []},
        {"user_id": "u2", "email": "a@x.test", "saved": []},
    ]), SCHEMAS["accounts"])
    # Made-up listing whose seller does not exist.
    listings = spark.createDataFrame(_rows(SCHEMAS["listings"], [
        {"item_id": "i1", "seller_id": "ghost", "item_name": "chair", "price": Decimal("10"), "quantity_available": 1},
    ]), SCHEMAS["listings"])
    got = {tuple(r) for r in constraint_violations({"accounts": accounts, "listings": listings}).collect()}
    assert ("listings", "i1", "fk", "seller_id") in got
    assert {("accounts", "u1", "unique", "email"), ("accounts", "u2", "unique", "email")} <= got
