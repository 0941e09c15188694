"""What shoppers do with listings, and what sellers are paid: reports over views, carts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.sources import requests as R

#: Share of an order's items that the marketplace keeps, by the seller's tier at the sale.
COMMISSION = {"pro": "0.125", "enterprise": "0.120"}
BASIC_COMMISSION = "0.130"


def purchase_funnel(
    listings: DataFrame, item_views: DataFrame, log: DataFrame, order_headers: DataFrame, order_lines: DataFrame,
) -> DataFrame:
    """How many people saw each listing, then put it in their cart, then bought it, in that order of time."""
    person = ["item_id", "user_id"]
    seen = item_views.filter(F.col("viewer_id").isNotNull()).groupBy("item_id", F.col("viewer_id").alias("user_id")).agg(
        F.min("viewed_at").alias("seen_at"))
    carts = R.requests(log, "/cart/items", "POST").select(J.string(F.col("v"), "$.itemId").alias("item_id"), "user_id", "ts")
    carted = carts.join(seen, person).filter("ts >= seen_at").groupBy(person).agg(F.min("ts").alias("carted_at"))
    made = F.coalesce("created_at", F.col("issue_date").cast("timestamp"))
    bought = order_lines.select("order_id", "item_id").join(
        order_headers.select("order_id", F.col("buyer_id").alias("user_id"), made.alias("made_at")), "order_id"
    ).groupBy(person).agg(F.max("made_at").alias("bought_at"))
    steps = seen.join(carted, person, "left").join(bought, person, "left")
    owners = listings.select("item_id", "seller_id")
    counts = steps.join(owners, "item_id").filter(~F.col("user_id").eqNullSafe(F.col("seller_id"))).groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count("carted_at").alias("carted"), F.count_if(F.col("bought_at") >= F.col("carted_at")).alias("buyers"))
    n = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("viewers", "carted", "buyers")}
    return listings.select("item_id").join(counts, "item_id", "left").select(
        "item_id", *[value.alias(c) for c, value in n.items()],
        F.try_divide(n["carted"], n["viewers"]).alias("cart_rate"), F.try_divide(n["buyers"], n["carted"]).alias("purchase_rate"))


def bought_together(order_lines: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The k listings that most orders hold together with each listing."""
    lines = order_lines.select("order_id", "item_id").filter("order_id IS NOT NULL").distinct().join(
        listings.select("item_id"), "item_id", "left_semi")
    pairs = lines.join(lines.withColumnRenamed("item_id", "other_item_id"), "order_id").filter("item_id != other_item_id")
    counts = pairs.groupBy("item_id", "other_item_id").agg(F.count("*").alias("orders"))
    best = Window.partitionBy("item_id").orderBy(F.desc("orders"), "other_item_id")
    return counts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "other_item_id", "orders")


def seller_payouts(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Sales, commission and payout per seller, month and currency as booked, and what the orders' present lines make due."""
    booked = ["items_subtotal", "platform_fee", "seller_payout"]
    orders = order_headers.dropna(subset=["seller_id", *booked])
    present = order_lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price_at_purchase")).cast("decimal(28,6)").alias("present"))
    rate = F.lit(BASIC_COMMISSION)
    for tier, share in COMMISSION.items():
        rate = F.when(F.col("seller_tier_at_sale") == tier, F.lit(share)).otherwise(rate)
    items = F.coalesce("present", F.lit(0).cast("decimal(28,6)"))
    due = items - F.round(items * rate.cast("decimal(4,3)"), 2)
    sums = orders.join(present, "order_id", "left").groupBy(
        "seller_id", F.trunc(F.coalesce(F.to_date("created_at"), "issue_date"), "month").alias("month"),
        F.upper("document_currency_code").alias("currency"),
    ).agg(F.count("*").alias("orders"), *[F.sum(c).cast("decimal(38,6)").alias(c) for c in booked],
          F.sum(due).cast("decimal(38,6)").alias("due_payout"))
    return sums.withColumn("correction", (F.col("due_payout") - F.col("seller_payout")).cast("decimal(38,6)"))
