"""First come, first served: decide requests that share stock, as a walk in their order would.

A request names the whole quantities its order holds once the request is accepted. It is accepted only if
the order exists, none of the order's items is left out, and every quantity fits what all other orders
leave of the item. A refused request changes nothing. With stock 5 and requests for 4, 3 and 1, the first
and the third are accepted; a running sum alone would get that wrong.

No group of requests is walked one by one. Each round works out, from the requests still open, the most
and the least that other orders can hold at every moment. A request that fits the most is accepted, one
that doesn't fit the least is refused, and both narrow the bounds of the next round. The earliest open
request always has exact bounds, so every round settles some; a sold-out item settles all its requests at
once. Rows are shuffled by order and by item and stretch of time, so neither a busy seller nor a much-wanted
item ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.ranking import sums_before
from souk.session import stored

#: Positions in the log that are summed up together for one item.
STRETCH = 50_000

_EARLIER = Window.unboundedPreceding, -1
_SO_FAR = Window.unboundedPreceding, Window.currentRow


def _bounds(claims: DataFrame) -> DataFrame:
    """For each claim, the least and most that its own order, and all others, can hold of the item before it."""
    one = Window.partitionBy("order_id", "item_id").orderBy("seq")
    since = Window.partitionBy("order_id", "item_id", "_turn").orderBy("seq").rowsBetween(*_SO_FAR)
    claims = claims.withColumn("_turn", F.count_if("accepted").over(one.rowsBetween(*_SO_FAR)))
    # After an accepted claim the order holds its quantity, or that of an open one since.
    least = F.when(F.col("_turn") == 0, F.lit(0.0)).otherwise(F.min("quantity").over(since))
    claims = claims.withColumns({"_most": F.greatest(F.max("quantity").over(since), F.lit(0.0)), "_least": least})
    claims = claims.withColumns({
        "own_most": F.coalesce(F.lag("_most").over(one), F.lit(0.0)), "own_least": F.coalesce(F.lag("_least").over(one), F.lit(0.0)),
        "seen": F.row_number().over(one) > 1, "held": F.count_if("accepted").over(one.rowsBetween(*_EARLIER)) > 0})
    claims = claims.withColumns({"_more": F.col("_most") - F.col("own_most"), "_fewer": F.col("_least") - F.col("own_least")})
    summed = sums_before(claims, "item_id", F.floor(F.col("seq") / STRETCH), ["seq", "order_id"], ["_more", "_fewer"])
    return summed.withColumns({"most": F.col("_more_before") - F.col("own_most"), "least": F.col("_fewer_before") - F.col("own_least")})


def _round(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """`requests` with further verdicts."""
    live = requests.filter("verdict is null or verdict = 'accepted'")
    bound = _bounds(claims.join(live.select("order_id", "seq", F.col("verdict").isNotNull().alias("accepted")), ["order_id", "seq"]))
    # An order may always keep or return what it surely holds.
    fits = (F.col("quantity") <= F.col("own_least")) & F.col("held") | (F.col("most") + F.col("quantity") <= F.col("total"))
    fails = ((F.col("quantity") > F.col("own_most")) | ~F.col("seen")) & (F.col("least") + F.col("quantity") > F.col("total"))
    known = F.col("total").isNotNull()
    judged = bound.groupBy("order_id", "seq").agg(
        F.bool_and(F.coalesce(fits & known, F.lit(False))).alias("fits"), F.bool_or(F.coalesce(fails | ~known, F.lit(True))).alias("fails"),
        F.count(F.lit(1)).alias("n"), F.count_if("seen").alias("seen"), F.count_if("held").alias("held"))
    before = Window.partitionBy("order_id").orderBy("seq").rowsBetween(*_EARLIER)
    accepted = F.col("verdict") == "accepted"
    # Accepted requests name all items of their order, so the order's items only grow in number.
    ordered = requests.join(judged, ["order_id", "seq"], "left").withColumns({
        "_may": F.coalesce(F.sum(F.col("n") - F.col("seen")).over(before), F.lit(0)),
        "_does": F.coalesce(F.sum(F.when(accepted, F.col("n") - F.col("held"))).over(before), F.lit(0)),
        "_exists": F.count_if(F.col("creates") & accepted).over(before) > 0,
        "_could": F.count_if(F.col("creates") & (F.col("verdict").isNull() | accepted)).over(before) > 0})
    stock = F.when(F.col("fits"), "accepted").when(F.col("fails"), "out_of_stock")
    verdict = (
        F.when(F.col("creates"), F.when(F.col("n").isNull(), "accepted").otherwise(stock))
        .when(~F.col("_could"), "unknown_order")
        .when(~F.col("_exists"), None)
        .when(~F.col("names_items"), "accepted")
        .when(F.coalesce("held", F.lit(0)) < F.col("_does"), "missing_line")
        .when(F.coalesce("seen", F.lit(0)) < F.col("_may"), None)
        .when(F.col("n").isNull(), "accepted")
        .otherwise(stock)
    )
    return ordered.select(*[F.coalesce("verdict", verdict).alias(c) if c == "verdict" else c for c in requests.columns])


def settle(requests: DataFrame, holdings: DataFrame, stock: DataFrame) -> DataFrame:
    """(order_id, seq, verdict) of every request: accepted, unknown_order, missing_line or out_of_stock.

    requests: order_id, seq (from 0), creates (true for a new order), items array<struct<item_id, quantity>>. An existing
    order's request with NULL items leaves them as they are. Quantities of an item named twice are added up.
    holdings: order_id, item_id, quantity of the orders that exist already; an order without items has one row with a NULL
    item. stock: item_id, stock. Items missing from it never fit. Requests are taken by seq, then order_id; (order_id, seq)
    is unique. NULL quantities count as 0.
    """
    touched = requests.filter("not creates").select("order_id").distinct()
    existing = holdings.join(touched, "order_id").groupBy("order_id").agg(
        F.collect_list(F.when(F.col("item_id").isNotNull(), F.struct("item_id", F.col("quantity").cast("double").alias("quantity")))).alias("items"))
    asked = requests.select("order_id", F.col("seq").cast("long").alias("seq"), "creates",
                            F.transform("items", lambda x: F.struct(x["item_id"].alias("item_id"), x["quantity"].cast("double").alias("quantity"))).alias("items"))
    start = existing.select("order_id", F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("creates"), "items")
    everything = stored(start.unionByName(asked), "stock-requests")
    claims = everything.select("order_id", "seq", F.explode("items").alias("x")).groupBy(
        "order_id", "seq", F.coalesce("x.item_id", F.lit("")).alias("item_id")).agg(F.sum(F.coalesce("x.quantity", F.lit(0.0))).alias("quantity"))
    # Everything there is of an item: in stock and held by orders that may change.
    held = claims.filter("seq = -1").groupBy("item_id").agg(F.sum("quantity").alias("_held"))
    total = stock.join(held, "item_id", "left").select(
        "item_id", (F.col("stock").cast("double") + F.coalesce("_held", F.lit(0.0))).alias("total"))
    claims = stored(claims.join(total, "item_id", "left"), "stock-claims")
    state = everything.select("order_id", "seq", "creates", F.col("items").isNotNull().alias("names_items"),
                              F.when(F.col("seq") == -1, "accepted").alias("verdict"))
    while True:
        state = stored(_round(state, claims), "stock-verdicts")
        if state.filter("verdict is null").isEmpty():
            return state.filter("seq >= 0").select("order_id", "seq", "verdict")


def settle_new(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """`settle` for requests that all open new orders."""
    nothing = requests.sparkSession.createDataFrame([], "order_id string, item_id string, quantity double")
    return settle(requests, nothing, stock)
