"""Appended order lines and UBL order documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.ids import derived_id
from souk.sources import requests as R


def _items(v: Column) -> Column:
    arr = F.when(J.is_array(v, "$.items"), F.try_variant_get(v, "$.items", "array<variant>"))
    return F.transform(arr, lambda x: F.struct(
        F.try_variant_get(x, "$.itemId", "string").alias("item_id"),
        F.try_variant_get(x, "$.quantity", "double").alias("quantity"),
        F.try_variant_get(x, "$.priceAtPurchase", "double").alias("price"),
    ))


def append_order_lines(log: DataFrame, order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines named in amendments that their existing order does not have yet, with line totals.
    Stock and headers are left alone; the latest request per order and item wins."""
    req = R.requests(log, "/orders/{orderId}", "PUT").withColumnRenamed("path_id", "order_id")
    lines = req.filter(J.is_object(F.col("v"))).select("order_id", "seq", F.explode(_items(F.col("v"))).alias("it"))
    lines = lines.select("order_id", "seq", "it.item_id", "it.quantity", "it.price").filter(
        F.col("item_id").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    )
    latest = lines.groupBy("order_id", "item_id").agg(F.max_by(F.struct("quantity", "price"), "seq").alias("l"))
    fresh = latest.join(order_headers.select("order_id"), "order_id", "left_semi").join(
        order_lines.select("order_id", "item_id"), ["order_id", "item_id"], "left_anti"
    )
    return fresh.select(
        derived_id("line", F.col("order_id"), F.col("item_id")).alias("line_id"), "order_id", "item_id",
        F.col("l.quantity").alias("quantity"), F.col("l.price").alias("price_at_purchase"),
        (F.col("l.quantity") * F.col("l.price")).alias("line_total"),
    )


UBL_NAMESPACES = {
    "_xmlns": "urn:oasis:names:specification:ubl:schema:xsd:Order-2",
    "_xmlns:cbc": "urn:oasis:names:specification:ubl:schema:xsd:CommonBasicComponents-2",
    "_xmlns:cac": "urn:oasis:names:specification:ubl:schema:xsd:CommonAggregateComponents-2",
}


def _party(col: str) -> Column:
    return F.struct(F.struct(F.struct(F.col(col).alias("cbc:ID")).alias("cac:PartyIdentification")).alias("cac:Party"))


def orders_to_ubl(placed: DataFrame) -> DataFrame:
    """One UBL Order-2 document per accepted order (from the placed-order rows,
    which carry the parsed request `v` and `lines`), elements in the order of that
    document type. Lines hold no prices."""
    acc = placed.filter(F.col("status") == "accepted")
    v = F.col("v")
    doc = F.struct(
        *[F.lit(uri).alias(name) for name, uri in UBL_NAMESPACES.items()],
        F.col("order_id").alias("cbc:ID"),
        F.to_date("ts").cast("string").alias("cbc:IssueDate"),
        J.string(v, "$.requestedInvoiceCurrencyCode").alias("cbc:RequestedInvoiceCurrencyCode"),
        J.string(v, "$.documentCurrencyCode").alias("cbc:DocumentCurrencyCode"),
        J.string(v, "$.pricingCurrencyCode").alias("cbc:PricingCurrencyCode"),
        J.string(v, "$.taxCurrencyCode").alias("cbc:TaxCurrencyCode"),
        F.try_variant_get(v, "$.accountingCost", "string").alias("cbc:AccountingCost"),
        _party("user_id").alias("cac:BuyerCustomerParty"),
        _party("seller").alias("cac:SellerSupplierParty"),
        F.struct(F.struct(F.struct(F.struct(J.string(v, "$.destinationCountryCode").alias("cbc:IdentificationCode"))
                                   .alias("cac:Country")).alias("cac:Address")).alias("cac:DeliveryLocation"))
        .alias("cac:Delivery"),
        F.struct(J.string(v, "$.paymentMethodCode").alias("cbc:PaymentMeansCode")).alias("cac:PaymentMeans"),
        F.transform("lines", lambda x, i: F.struct(F.struct(
            (i + 1).cast("string").alias("cbc:ID"),
            x["quantity"].alias("cbc:Quantity"),
            F.struct(F.coalesce(x["item_name"], x["item_id"]).alias("cbc:Name")).alias("cac:Item"),
        ).alias("cac:LineItem"))).alias("cac:OrderLine"),
    )
    xml = F.concat(F.lit('<?xml version="1.0" encoding="UTF-8"?>\n'),
                   F.to_xml(doc, {"rowTag": "Order", "validateName": "false"}))
    return acc.select("order_id", "request_id", xml.alias("ubl_xml_content"))
