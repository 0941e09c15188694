"""Every logged change to orders in one sequence: direct orders, paid checkouts and amendments over shared stock.

Each kind of request is read into the same columns (`CHANGES`), with the reason for refusing it where that
doesn't depend on other requests. What is left is decided together, first come, first served
(souk/operators/firstcome.py). Everything else follows from the accepted requests by aggregates: an order's
lines are those of its last accepted request that names items, a header field is the last one set, and stock
is what all orders together no longer hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.ids import derived_id
from souk.functions.tiers import effective_tier
from souk.operators import orders as O
from souk.operators import payments as P
from souk.operators.firstcome import settle
from souk.sources import requests as R
from souk.session import stored

# Header fields an amendment may set (request key -> column).
HEADER_FIELDS = {
    "orderName": "order_name", "documentCurrencyCode": "document_currency_code",
    "pricingCurrencyCode": "pricing_currency_code", "taxCurrencyCode": "tax_currency_code",
    "requestedInvoiceCurrencyCode": "requested_invoice_currency_code", "paymentMethodCode": "payment_method_code",
    "destinationCountryCode": "destination_country_code", "accountingCost": "accounting_cost", "status": "status",
}
COSTS = {"items": "total_order_item_cost", "tax": "total_tax_cost", "payment": "payment_method_cost", "total": "total_cost"}

ITEMS = "array<struct<item_id: string, quantity: double, price: double>>"
#: `fields` holds the header columns a request sets, as text; `creates` tells new orders from changed ones.
CHANGES = ["kind", "seq", "request_id", "ts", "order_id", "creates", "buyer_id", "seller_id", "refused", "items", "fields"]

#: Stored money ends below this, stored quantities at the largest 32-bit number.
MOST_MONEY, MOST_UNITS = 1e12, 2**31 - 1


def _fields(**values: Column) -> Column:
    return F.create_map(*[x for name, value in values.items() for x in (F.lit(name), value.cast("string"))])


def _item_total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda total, x: total + x["quantity"] * x["price"])


def _unstorable(items: Column, accounting: Column) -> Column:
    """Half pieces and sums too large for the tables; one fifth covers tax and payment cost."""
    odd = F.exists(items, lambda x: (x["quantity"] != F.floor(x["quantity"])) | (x["quantity"] > MOST_UNITS) | (x["price"] >= MOST_MONEY))
    return F.coalesce(odd | (1.2 * _item_total(items) + F.coalesce(accounting, F.lit(0.0)) >= MOST_MONEY), F.lit(False))


def direct_changes(log: DataFrame, listings: DataFrame) -> DataFrame:
    rows = O.checked_orders(log, listings)
    v = F.col("v")
    accounting = J.number(v, "$.accountingCost")
    items = F.transform("lines", lambda x: F.struct(x["item_id"].alias("item_id"), x["quantity"].alias("quantity"), x["price"].alias("price")))
    order_id = derived_id("order", F.col("request_id"))
    texts = {column: J.string(v, f"$.{key}") for key, column in HEADER_FIELDS.items() if key not in ("orderName", "accountingCost", "status")}
    return rows.select(
        F.lit("ordered").alias("kind"), "seq", "request_id", "ts", order_id.alias("order_id"), F.lit(True).alias("creates"),
        F.col("user_id").alias("buyer_id"), F.col("seller").alias("seller_id"),
        F.coalesce("refused", F.when(_unstorable(items, accounting), "unstorable")).alias("refused"), items.cast(ITEMS).alias("items"),
        _fields(order_name=F.concat(F.lit("order-"), order_id), accounting_cost=accounting, status=F.lit("pending"), **texts).alias("fields"))


def paid_changes(log: DataFrame) -> DataFrame:
    """Orders of paid checkout sessions; each webhook routed to orders has one row."""
    items = F.transform("line_items", lambda x: F.struct(x["item_id"].alias("item_id"), x["quantity"].cast("double").alias("quantity"),
                                                         (x["unit_cents"] / 100.0).alias("price")))
    refused = (F.when(~F.col("paid"), "unpaid").when(F.col("duplicate"), "duplicate_order").when(F.size("line_items") == 0, "no_items")
               .when(F.col("order_id").isNull() | _unstorable(items, F.lit(0.0)), "unstorable"))
    currency = F.lit(P.DEFAULT_CURRENCY)
    return P.first_per_order(P.paid_sessions(P.route_events(log))).select(
        F.lit("paid").alias("kind"), "seq", F.col("event_id").alias("request_id"), "ts", "order_id", F.lit(True).alias("creates"),
        "buyer_id", "seller_id", refused.alias("refused"), items.cast(ITEMS).alias("items"),
        _fields(order_name=F.concat(F.lit("order-"), "order_id"), accounting_cost=F.lit(P.DEFAULT_ACCOUNTING_COST), status=F.lit("pending"),
                document_currency_code=currency, pricing_currency_code=currency, tax_currency_code=currency,
                requested_invoice_currency_code=currency, payment_method_code=F.col("payment_method"),
                destination_country_code=F.col("country")).alias("fields"))


def _bad_item(x: Column) -> Column:
    """An item needs itemId as text, a whole quantity and a price, neither below 0."""
    def number(path):
        return F.when(O.is_number_type(O.variant_type(x, path)), F.try_variant_get(x, path, "double"))

    quantity, price = number("$.quantity"), number("$.priceAtPurchase")
    good = (O.variant_type(x, "$.itemId") == "STRING") & (quantity >= 0) & (quantity == F.floor(quantity)) & (price >= 0)
    return ~F.coalesce(good, F.lit(False))


def amendments(log: DataFrame) -> DataFrame:
    """PUT requests on orders, one per request_id; `buyer_id` holds the caller until the order is looked up."""
    v = F.col("v")
    given = F.when(J.is_array(v, "$.items"), F.try_variant_get(v, "$.items", "array<variant>"))
    named = J.present(v, "$.items") & ~J.is_null_value(v, "$.items")
    cost = J.present(v, "$.accountingCost") & ~J.is_null_value(v, "$.accountingCost")
    items = F.transform(given, lambda x: F.struct(
        F.try_variant_get(x, "$.itemId", "string").alias("item_id"), F.try_variant_get(x, "$.quantity", "double").alias("quantity"),
        F.try_variant_get(x, "$.priceAtPurchase", "double").alias("price")))
    names = F.transform(items, lambda x: x["item_id"])
    bad_items = F.coalesce(F.exists(given, _bad_item) | (F.size(F.array_distinct(names)) < F.size(names)), F.lit(True))
    refused = (
        F.when(~J.is_object(v), "bad_json")
        .when(cost & ~J.is_number(v, "$.accountingCost") | named & bad_items, "invalid")
        .when(_unstorable(F.coalesce(items, F.array().cast(ITEMS)), J.number(v, "$.accountingCost")), "unstorable")
    )
    entries = F.array(*[F.when(J.present(v, f"$.{key}"), F.struct(F.lit(column).alias("key"), F.try_variant_get(v, f"$.{key}", "string").alias("value")))
                        for key, column in HEADER_FIELDS.items()])
    return R.requests(log, "/orders/{orderId}", "PUT").select(
        F.lit("amended").alias("kind"), "seq", "request_id", "ts", F.col("path_id").alias("order_id"), F.lit(False).alias("creates"),
        F.col("user_id").alias("buyer_id"), F.lit(None).cast("string").alias("seller_id"), refused.alias("refused"),
        F.when(refused.isNull(), items).cast(ITEMS).alias("items"),
        F.when(J.is_object(v), F.map_from_entries(F.array_compact(entries))).alias("fields"))


def decide(changes: list[DataFrame], headers: DataFrame, lines: DataFrame, listings: DataFrame) -> DataFrame:
    """All changes with `status` (accepted or rejected) and `reason`, as a stored table."""
    asked = changes[0]
    for more in changes[1:]:
        asked = asked.unionByName(more)
    asked = stored(asked, "order-changes")
    stored_parties = headers.select("order_id", F.col("buyer_id").alias("_buyer"), F.col("seller_id").alias("_seller"), F.lit(True).alias("_stored"))
    parties = stored_parties.unionByName(asked.filter("creates and refused is null").select(
        "order_id", F.col("buyer_id").alias("_buyer"), F.col("seller_id").alias("_seller"), F.lit(False).alias("_stored")))
    # A stored order keeps its id: a payment that names it again creates nothing.
    parties = parties.groupBy("order_id").agg(F.max_by(F.struct("_buyer", "_seller"), "_stored").alias("_of"), F.max("_stored").alias("_stored"))
    is_party = F.coalesce(F.col("buyer_id") == F.col("_of._buyer"), F.lit(False)) | F.coalesce(F.col("buyer_id") == F.col("_of._seller"), F.lit(False))
    checked = asked.join(parties, "order_id", "left").withColumn("refused", F.coalesce(
        "refused", F.when(F.col("creates"), F.when(F.col("_stored"), "duplicate_order"))
        .when(F.col("_of").isNull(), "unknown_order").when(~is_party, "not_party")))
    checked = stored(checked.select(CHANGES), "checked-order-changes")

    amended = checked.filter("not creates").select("order_id").distinct()
    holdings = headers.select("order_id").join(amended, "order_id", "left_semi").select(
        "order_id", F.lit(None).cast("string").alias("item_id"), F.lit(0).alias("quantity")
    ).unionByName(lines.filter("item_id is not null").join(amended, "order_id", "left_semi").select("order_id", "item_id", "quantity"))
    # A stranger's request only asks whether the order exists at that moment.
    open_ones = checked.filter("refused is null or refused = 'not_party'").select(
        "order_id", "seq", "creates", F.when(F.col("refused").isNull(), F.col("items")).alias("items"))
    verdicts = settle(open_ones, holdings, listings.select("item_id", F.col("quantity_available").alias("stock")))
    reason = F.coalesce(F.when(F.col("verdict") != "accepted", F.col("verdict")), F.col("refused"))
    return stored(checked.join(verdicts, ["order_id", "seq"], "left").select(
        *[c for c in CHANGES if c != "refused"], F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason")), "decided-order-changes")


def header_states(decided: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The changeable header fields and costs of an order after each accepted change: order_id, seq, columns of the header."""
    accepted = decided.filter("status = 'accepted'")
    orders = accepted.select("order_id").distinct()
    gone = lines.filter("item_id is null").join(orders, "order_id", "left_semi").groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price_at_purchase").cast("double")).alias("_gone"))
    start = headers.join(orders, "order_id", "left_semi").select(
        "order_id", F.lit(-1).cast("long").alias("seq"), _fields(**{c: F.col(c) for c in HEADER_FIELDS.values() if c in headers.columns}).alias("fields"),
        F.coalesce(F.col("total_order_item_cost").cast("double"), F.lit(0.0)).alias("_items"))
    changed = accepted.join(gone, "order_id", "left").select(
        "order_id", "seq", "fields", (_item_total(F.col("items")) + F.coalesce("_gone", F.lit(0.0))).alias("_items"))
    so_far = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    states = start.unionByName(changed).select(
        "order_id", "seq", F.coalesce(latest(F.col("_items")), F.lit(0.0)).alias("_items"),
        *[latest(F.when(F.map_contains_key("fields", F.lit(c)), F.struct(F.col("fields")[c].alias("x"))))["x"].alias(c)
          for c in HEADER_FIELDS.values()])
    accounting = F.col("accounting_cost").try_cast("double")
    costs = O.totals(F.col("_items"), F.col("payment_method_code"), F.coalesce(accounting, F.lit(0.0)))
    return states.filter("seq >= 0").withColumns({column: costs[name] for name, column in COSTS.items()} | {"accounting_cost": accounting}).drop("_items")


def amend_orders(log: DataFrame, headers: DataFrame, lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Outcome of every amendment, each applied to what earlier ones left, and the order's total after it."""
    decided = decide([amendments(log)], headers, lines, listings)
    totals = header_states(decided, headers, lines).select("order_id", "seq", F.col("total_cost").alias("new_total"))
    return decided.join(totals, ["order_id", "seq"], "left").select("request_id", "order_id", "status", "reason", "new_total")


def _units(decided: DataFrame, kind: str) -> DataFrame:
    """Item quantities of the accepted requests of one kind, each order's last that names items."""
    rows = decided.filter((F.col("status") == "accepted") & (F.col("kind") == kind) & F.col("items").isNotNull())
    last = rows.groupBy("order_id").agg(F.max_by("items", "seq").alias("items"))
    return last.select("order_id", F.explode("items").alias("x")).groupBy("order_id", F.col("x.item_id").alias("item_id")).agg(
        F.sum("x.quantity").alias("quantity"),
        # Lines of one item are stored as one, at their mean price.
        F.coalesce(F.try_divide(F.sum(F.col("x.quantity") * F.col("x.price")), F.sum("x.quantity")), F.max("x.price")).alias("price"))


def stock_movements(decided: DataFrame, lines: DataFrame, listings: DataFrame) -> DataFrame:
    """(item_id, opening, ordered, paid, amended, closing) of every listing: the units each kind of request took."""
    ordered, paid, amended = (_units(decided, kind) for kind in ("ordered", "paid", "amended"))
    # An amended order returns what it held before its first amendment.
    before = lines.filter("item_id is not null").select("order_id", "item_id", F.col("quantity").cast("double").alias("quantity")).unionByName(
        ordered.unionByName(paid).select("order_id", "item_id", "quantity")).join(amended.select("order_id").distinct(), "order_id", "left_semi")
    parts = [ordered.select("item_id", F.lit("ordered").alias("kind"), "quantity"), paid.select("item_id", F.lit("paid").alias("kind"), "quantity"),
             amended.select("item_id", F.lit("amended").alias("kind"), "quantity"),
             before.select("item_id", F.lit("amended").alias("kind"), (-F.col("quantity")).alias("quantity"))]
    moved = parts[0]
    for part in parts[1:]:
        moved = moved.unionByName(part)
    kinds = ["ordered", "paid", "amended"]
    taken = moved.groupBy("item_id").agg(*[F.sum(F.when(F.col("kind") == k, F.col("quantity"))).cast("long").alias(k) for k in kinds])
    filled = listings.select("item_id", F.col("quantity_available").cast("long").alias("opening")).join(taken, "item_id", "left").withColumns(
        {k: F.coalesce(k, F.lit(0).cast("long")) for k in kinds})
    return filled.withColumn("closing", F.col("opening") - F.col("ordered") - F.col("paid") - F.col("amended"))


def resulting_tables(decided: DataFrame, headers: DataFrame, lines: DataFrame, listings: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    """The complete tables after all accepted changes, and the refused requests with their reason."""
    states = header_states(decided, headers, lines)
    last = stored(states.groupBy("order_id").agg(F.max_by(F.struct(*[c for c in states.columns if c != "order_id"]), "seq").alias("_now")), "order-headers-now")
    changeable = [*HEADER_FIELDS.values(), *COSTS.values()]
    kept = headers.join(last, "order_id", "left").select(
        *[F.when(F.col("_now").isNull(), F.col(c)).otherwise(F.col(f"_now.{c}").try_cast(headers.schema[c].dataType)).alias(c)
          if c in changeable else F.col(c) for c in headers.columns])
    created = decided.filter("status = 'accepted' and creates").drop("status", "fields").join(last, "order_id")
    cents = F.round(_item_total(F.col("items")) * 100).cast("long")
    created = created.join(accounts.select(F.col("user_id").alias("seller_id"), effective_tier(F.col("subscription_tier")).alias("_tier")), "seller_id", "left")
    tier = F.coalesce("_tier", F.lit("free"))
    fees = P.fee_columns(cents, tier)
    money = {"items_subtotal": cents, "buyer_processing_fee": fees["buyer_fee_cents"], "platform_fee": fees["commission_cents"],
             "seller_payout": fees["payout_cents"]}
    by_card = F.col("kind") == "paid"
    new = created.select("order_id", "buyer_id", "seller_id", F.to_date("ts").alias("issue_date"), F.col("ts").alias("created_at"),
                         *[F.col(f"_now.{c}").alias(c) for c in changeable], *[F.when(by_card, value / 100.0).alias(c) for c, value in money.items()],
                         F.when(by_card, tier).alias("seller_tier_at_sale"))
    new = new.select(*[(F.col(f.name) if f.name in new.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in headers.schema])

    held = _units(decided, "ordered").unionByName(_units(decided, "paid"))
    amended = _units(decided, "amended")
    held = stored(held.join(amended.select("order_id").distinct(), "order_id", "left_anti").unionByName(amended), "order-lines-now")
    now = held.select("order_id", "item_id", F.col("quantity").alias("_quantity"), F.col("price").alias("_price"))
    same = lines.join(now, ["order_id", "item_id"], "left").withColumns({
        "quantity": F.coalesce(F.col("_quantity").cast("int"), "quantity"),
        "price_at_purchase": F.coalesce(F.col("_price").try_cast(lines.schema["price_at_purchase"].dataType), "price_at_purchase")}).select(lines.columns)
    added = held.join(lines.select("order_id", "item_id"), ["order_id", "item_id"], "left_anti").select(
        derived_id("line", F.col("order_id"), F.col("item_id")).alias("line_id"), "order_id", "item_id", "quantity",
        F.lit(0).alias("tax_percent_per"), F.lit(10).alias("tax_percent_total"), F.col("price").alias("price_at_purchase"))
    added = added.select(*[F.col(f.name).cast(f.dataType) for f in lines.schema])
    closing = stock_movements(decided, lines, listings).select("item_id", F.col("closing").cast("int").alias("_closing"))
    return {
        "order_headers": kept.unionByName(new), "order_lines": same.unionByName(added),
        "listings": listings.join(closing, "item_id").withColumn("quantity_available", F.col("_closing")).select(listings.columns),
        "order_change_quarantine": decided.filter("status = 'rejected'").select("kind", "seq", "request_id", "order_id", "reason"),
    }
