"""Seller analytics for every seller at once.

A report that once answered for one seller per request is a grouped plan here:
`where seller_id = ?` becomes `groupBy(seller_id)` and `now()` becomes an
explicit `as_of`. All measures of one report share that instant.

Two sales attributions exist on purpose: the basic report credits the order's
seller; every other measure credits the listing's seller (lines of deleted
listings then drop out).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from souk.functions.numeric import round_half_away, round_half_up
from souk.functions.tiers import effective_tier, tier_rank
from souk.functions.timeutil import within, add_months, days_before, month_start, parse_instant, quarter_start, ts
from souk.operators.ranking import number_within, rank_within, top_per_group
from souk.session import stored

SECONDS_PER_30_DAYS = 2_592_000


# --------------------------------------------------------------------- facts

def counted_orders(order_headers: DataFrame, as_of) -> DataFrame:
    """Headers that can count at as_of: created no later than as_of, or undated."""
    t = ts(parse_instant(as_of))
    return order_headers.filter(F.col("created_at").isNull() | (F.col("created_at") <= t))


def order_facts(order_lines: DataFrame, order_headers: DataFrame, as_of) -> DataFrame:
    """One row per counted order line with its order's seller and revenue; needs no listings."""
    headers = counted_orders(order_headers, as_of).select(
        "order_id", "buyer_id", F.col("seller_id").alias("order_seller_id"), "created_at"
    )
    lines = order_lines.select("line_id", "order_id", "item_id", "quantity", "price_at_purchase")
    return lines.join(headers, "order_id").select(
        "line_id", "order_id", "item_id", "buyer_id", "order_seller_id", "created_at", "quantity",
        (F.col("price_at_purchase") * F.col("quantity")).cast("decimal(38,6)").alias("revenue"),
    )


def sales_facts(order_lines: DataFrame, order_headers: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    """One row per counted order line with both seller attributions and revenue."""
    items = listings.select("item_id", F.col("seller_id").alias("item_seller_id"), "category_id")
    return order_facts(order_lines, order_headers, as_of).join(items, "item_id", "left").select(
        "line_id", "order_id", "item_id", "buyer_id", "order_seller_id", "item_seller_id",
        "category_id", "created_at", "quantity", "revenue",
    )


def listing_sales(facts: DataFrame) -> DataFrame:
    """Facts credited to the listing's seller (`seller_id`)."""
    return facts.filter(F.col("item_seller_id").isNotNull()).withColumnRenamed("item_seller_id", "seller_id")


def listing_sellers(listings: DataFrame) -> DataFrame:
    return listings.select("seller_id").filter(F.col("seller_id").isNotNull()).distinct()


def all_sellers(listings: DataFrame, order_headers: DataFrame) -> DataFrame:
    return (
        listings.select("seller_id")
        .unionByName(order_headers.select("seller_id"))
        .filter(F.col("seller_id").isNotNull())
        .distinct()
    )


def _money(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


# ------------------------------------------------------------ order sellers

def period_sales(facts: DataFrame, as_of) -> DataFrame:
    """Per order seller: quarter, month and last-month revenue, quarter orders, units."""
    t = parse_instant(as_of)
    q0, m0 = ts(quarter_start(t)), ts(month_start(t))
    lm0 = ts(add_months(month_start(t), -1))
    c = F.col("created_at")
    rev = F.col("revenue")
    return (
        facts.filter(F.col("order_seller_id").isNotNull())
        .groupBy(F.col("order_seller_id").alias("seller_id"))
        .agg(
            _money(F.sum(F.when(c >= q0, rev))).alias("revenue_this_quarter"),
            _money(F.sum(F.when(c >= m0, rev))).alias("revenue_this_month"),
            _money(F.sum(F.when((c >= lm0) & (c < m0), rev))).alias("revenue_last_month"),
            F.countDistinct(F.when(c >= q0, F.col("order_id"))).alias("orders_this_quarter"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_total"),
        )
    )


def growth(this: Column, last: Column) -> Column:
    """(this - last) / last * 100 to 1 decimal; NULL unless `last` is positive."""
    return F.when(last > 0, round_half_away((this - last) / last * 100, 1))


def month_over_month(period: DataFrame) -> DataFrame:
    this, last = F.col("revenue_this_month"), F.col("revenue_last_month")
    return period.select(
        "seller_id", this.alias("this_month"), last.alias("last_month"), growth(this, last).alias("month_over_month")
    )


def active_listings(listings: DataFrame) -> DataFrame:
    return (
        listings.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_if(F.col("quantity_available") > 0).alias("active_listings"),
            F.count(F.lit(1)).alias("total_listings"),
        )
    )


# ---------------------------------------------------------- listing sellers

def _window_90(facts: DataFrame, as_of) -> DataFrame:
    t = parse_instant(as_of)
    return facts.filter(within(F.col("created_at"), ts(days_before(t, 90)), ts(t)))


def view_counts(item_views: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    """90-day views per listing seller. Views are counted per listing first, so a
    hot listing is reduced map-side before it meets the listings join."""
    t = parse_instant(as_of)
    per_item = (
        item_views.filter(within(F.col("viewed_at"), ts(days_before(t, 90)), ts(t)))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_item.join(listings.select("item_id", "seller_id").filter(F.col("seller_id").isNotNull()), "item_id")
        .groupBy("seller_id")
        .agg(F.sum("n").cast("bigint").alias("views"))
    )


def orders_90(sales: DataFrame, as_of) -> DataFrame:
    return (
        _window_90(sales, as_of)
        .groupBy("seller_id")
        .agg(
            F.countDistinct("order_id").alias("orders_90d"),
            F.sum("revenue").cast("double").alias("revenue_90d"),
        )
    )


def conversion(sellers: DataFrame, sales: DataFrame, item_views: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    views = view_counts(item_views, listings, as_of)
    orders = orders_90(sales, as_of)
    v = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    o = F.coalesce(F.col("orders_90d"), F.lit(0)).cast("bigint")
    return (
        sellers.join(views, "seller_id", "left")
        .join(orders, "seller_id", "left")
        .select(
            "seller_id",
            v.alias("views"),
            o.alias("orders"),
            F.when(v > 0, round_half_away(o / v * 100, 2)).alias("conversion_rate"),
        )
    )


def average_order_value(sellers: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    orders = orders_90(sales, as_of)
    o = F.coalesce(F.col("orders_90d"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("revenue_90d"), F.lit(0.0))
    return sellers.join(orders, "seller_id", "left").select(
        "seller_id",
        r.alias("revenue_90d"),
        o.alias("orders_90d"),
        F.when(o > 0, round_half_away(r / o, 2)).otherwise(F.lit(0.0)).alias("average_order_value"),
    )


def monthly_revenue(sales: DataFrame, as_of) -> DataFrame:
    """Revenue per seller and calendar month since as_of - 6 months, oldest first."""
    t = parse_instant(as_of)
    lo = ts(add_months(t, -6))
    m = F.to_date(F.date_trunc("month", F.col("created_at")))
    monthly = (
        sales.filter(within(F.col("created_at"), lo, ts(t)))
        .groupBy("seller_id", m.alias("month_start"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
        .withColumn("month", F.date_format("month_start", "MMM"))
    )
    # At most seven months per seller, so this window's groups are bounded.
    return number_within(monthly, ["seller_id"], [F.col("month_start")]).select(
        "seller_id", "month_start", "month", "revenue", F.col("position").cast("int")
    )


def _buyer_groups(sales: DataFrame) -> DataFrame:
    """Per seller and buyer (NULL buyer is one group): lines and revenue."""
    return sales.groupBy("seller_id", "buyer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("spend")
    )


def repeat_buyer_rate(sales: DataFrame) -> DataFrame:
    return (
        _buyer_groups(sales)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("total_buyers"), F.count_if(F.col("lines") > 1).alias("repeat_buyers"))
        .withColumn(
            "repeat_buyer_rate",
            round_half_away(F.col("repeat_buyers") / F.col("total_buyers") * 100, 1),
        )
    )


def lifetime_value(sales: DataFrame) -> DataFrame:
    """Buyer count and mean spend per buyer group; the mean is total spend / groups."""
    return (
        _buyer_groups(sales)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("unique_buyers"), F.sum("spend").cast("double").alias("_total"))
        .select(
            "seller_id",
            "unique_buyers",
            round_half_away(F.col("_total") / F.col("unique_buyers"), 2).alias("customer_lifetime_value"),
        )
    )


def churn_risk(sales: DataFrame, as_of) -> DataFrame:
    """Buyers active in [as_of-6mo, as_of-3mo] and not in [as_of-3mo, as_of]."""
    t = parse_instant(as_of)
    six, three = ts(add_months(t, -6)), ts(add_months(t, -3))
    c = F.col("created_at")
    per_buyer = (
        sales.filter(F.col("buyer_id").isNotNull())
        .groupBy("seller_id", "buyer_id")
        .agg(
            F.bool_or(within(c, six, three)).alias("earlier"),
            F.bool_or(within(c, three, ts(t))).alias("recent"),
        )
        .groupBy("seller_id")
        .agg(F.count_if(F.col("earlier") & ~F.coalesce(F.col("recent"), F.lit(False))).alias("n"))
    )
    sellers = sales.select("seller_id").distinct()
    return sellers.join(per_buyer, "seller_id", "left").select(
        "seller_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("churn_risk_count")
    )


def inventory_turnover(listings: DataFrame) -> DataFrame:
    """Mean days from listing to last edit over sold-out listings, half away from zero."""
    days = (F.unix_micros("last_updated") - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)
    per_seller = (
        listings.filter(
            (F.col("quantity_available") == 0) & (F.col("last_updated") > F.col("created_at"))
        )
        .groupBy("seller_id")
        .agg(F.avg(days).alias("d"))
    )
    return listing_sellers(listings).join(per_seller, "seller_id", "left").select(
        "seller_id",
        F.coalesce(round_half_away(F.col("d"), 0), F.lit(0.0)).cast("bigint").alias("inventory_turnover_days"),
    )


def _fit_months(rows: GroupedData, *others: Column) -> DataFrame:
    """Least-squares line per group through its months (t in epoch seconds, revenue y); NULL t is no month."""
    return rows.agg(
        F.count("t").alias("points"), F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("start"),
        F.max("t").alias("t_last"), F.max_by("y", "t").alias("y_last"), *others,
    )


def _epoch(month: str) -> Column:
    return F.unix_seconds(F.col(month).cast("timestamp")).cast("double")


def _next_quarter() -> Column:
    """The fitted line at 30, 60 and 90 days after the last month, each floored at 0, summed, then rounded.
    One month stands for itself; none gives 0."""
    ahead = [F.col("start") + F.col("slope") * (F.col("t_last") + F.lit(float(k * SECONDS_PER_30_DAYS))) for k in (1, 2, 3)]
    line = sum((F.greatest(F.lit(0.0), y) for y in ahead), F.lit(0.0))
    return round_half_up(F.when(F.col("points") >= 2, line).when(F.col("points") == 1, F.col("y_last")).otherwise(F.lit(0.0)))


def revenue_forecast(sellers: DataFrame, monthly: DataFrame) -> DataFrame:
    """Next quarter's revenue of every seller, from the line through their monthly revenue."""
    points = monthly.select("seller_id", _epoch("month_start").alias("t"), F.col("revenue").alias("y"))
    return sellers.join(_fit_months(points.groupBy("seller_id")), "seller_id", "left").select(
        "seller_id", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), _next_quarter().alias("forecast_next_quarter")
    )


def primary_category(listings: DataFrame) -> DataFrame:
    """Category with most of a seller's listings; NULL category is a value; ties to the smallest id, NULL last."""
    counts = (
        listings.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "category_id")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )
    # A seller has at most one row per category, so each group is small.
    best = top_per_group(
        counts, ["seller_id"], [F.col("listing_count").desc(), F.col("category_id").asc_nulls_last()]
    )
    return best.select("seller_id", F.col("category_id").alias("primary_category_id"), "listing_count")


def category_revenue_rank(sales_any_seller: DataFrame, as_of) -> DataFrame:
    """Percent rank of each (category, listing seller) 90-day revenue within its category.
    The NULL seller is one group. Ranked over all sellers before any gating."""
    per = (
        _window_90(sales_any_seller, as_of)
        .filter(F.col("category_id").isNotNull())
        .groupBy("category_id", F.col("item_seller_id").alias("seller_id"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    # Exact RANK from counts per revenue band, so a category holding many sellers
    # is not sorted in a single task. The ranks read these sums three times: they are stored once.
    ranked = rank_within(stored(per, "category-revenue"), ["category_id"], "revenue")
    pct = F.when(F.col("group_size") > 1, (F.col("rank") - 1) / (F.col("group_size") - 1)).otherwise(F.lit(0.0))
    return ranked.withColumn("pct_rank", pct.cast("double")).drop("rank", "group_size")


def position_label(pct: Column) -> Column:
    return (
        F.when(pct >= 0.9, "leading").when(pct >= 0.7, "strong").when(pct >= 0.4, "mid").otherwise("emerging")
    )


def competitive_position(sellers: DataFrame, facts: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    ranks = category_revenue_rank(facts, as_of).select(
        "seller_id", F.col("category_id").alias("primary_category_id"), "pct_rank"
    )
    prim = primary_category(listings).select("seller_id", "primary_category_id")
    pct = F.coalesce(F.col("pct_rank"), F.lit(0.0))
    return (
        sellers.join(prim, "seller_id", "left")
        .join(ranks, ["seller_id", "primary_category_id"], "left")
        .select(
            "seller_id",
            pct.alias("pct_rank"),
            position_label(pct).alias("competitive_position"),
            round_half_away(pct * 100, 1).alias("market_share_segment"),
        )
    )


def top_category(sellers: DataFrame, sales: DataFrame, categories: DataFrame, as_of) -> DataFrame:
    per = (
        _window_90(sales, as_of)
        .join(categories, "category_id")
        .groupBy("seller_id", "category_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # One row per seller and category: groups are bounded by the category count.
    best = top_per_group(per, ["seller_id"], [F.col("revenue").desc(), F.col("category_name").asc()])
    return sellers.join(best, "seller_id", "left").select(
        "seller_id", F.col("category_name").alias("top_category"), F.col("revenue").cast("double").alias("revenue")
    )


# ------------------------------------------------------------------ tiers

def entitled(accounts: DataFrame, tier: str) -> DataFrame:
    """Accounts whose tier rank is at least `tier`'s."""
    need = {"free": 0, "pro": 1, "enterprise": 2}[tier]
    rank = tier_rank(F.col("subscription_tier"))
    return accounts.select(
        "user_id",
        effective_tier(F.col("subscription_tier")).alias("effective_tier"),
        rank.cast("int").alias("tier_rank"),
    ).filter(F.col("tier_rank") >= need)


# ---------------------------------------------------------------- reports

def basic_report(listings: DataFrame, order_headers: DataFrame, order_lines: DataFrame, as_of) -> DataFrame:
    period = period_sales(order_facts(order_lines, order_headers, as_of), as_of)
    active = active_listings(listings).select("seller_id", "active_listings")
    return (
        all_sellers(listings, order_headers)
        .join(period, "seller_id", "left")
        .join(active, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("revenue_this_quarter", F.lit(0.0)).alias("revenue_this_quarter"),
            F.coalesce("revenue_this_month", F.lit(0.0)).alias("revenue_this_month"),
            F.coalesce("orders_this_quarter", F.lit(0)).cast("bigint").alias("orders_this_quarter"),
            F.coalesce("units_total", F.lit(0)).cast("bigint").alias("items_sold_total"),
            F.coalesce("active_listings", F.lit(0)).cast("bigint").alias("active_listings"),
            growth(F.col("revenue_this_month"), F.col("revenue_last_month")).alias("month_over_month"),
        )
    )


def _gated_sales(accounts, listings, order_headers, order_lines, tier, as_of):
    sellers = entitled(accounts, tier).select(F.col("user_id").alias("seller_id"))
    facts = sales_facts(order_lines, order_headers, listings, as_of)
    sales = listing_sales(facts).join(sellers, "seller_id", "left_semi")
    return sellers, facts, sales


def sales_parts(sales: DataFrame, parts: list[str], as_of) -> DataFrame:
    """Sums of each seller's sales by every column of `parts` on its own, from one pass over the sales.

    `part` names the column a row is for: order_id, buyer_id, category_id or month_start (the month
    of sales in the last six months, else NULL); the other columns are NULL there. A NULL value is a
    group like any other. Each row has its lines, its revenue, the revenue of the last 90 days with
    `recent_lines`, and whether it sold in the last three months or in the three before.
    """
    t = parse_instant(as_of)
    now, created = ts(t), F.col("created_at")
    half_year, quarter = ts(add_months(t, -6)), ts(add_months(t, -3))
    recent = within(created, ts(days_before(t, 90)), now)
    month = F.when(within(created, half_year, now), F.to_date(F.date_trunc("month", created)))
    rows = sales.withColumn("month_start", month).select(
        "seller_id", *parts, "revenue", recent.alias("recent"),
        within(created, half_year, quarter).alias("earlier"), within(created, quarter, now).alias("later"),
    )
    name = F.coalesce(*[F.when(F.grouping(p) == 0, F.lit(p)) for p in parts])
    return rows.groupingSets([["seller_id", p] for p in parts], "seller_id", *parts).agg(
        name.alias("part"), F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
        F.count_if("recent").alias("recent_lines"), F.sum(F.when(F.col("recent"), F.col("revenue"))).alias("recent_revenue"),
        F.bool_or("earlier").alias("earlier"), F.bool_or("later").alias("later"),
    )


def pro_report(accounts, listings, order_headers, order_lines, item_views, categories, as_of) -> DataFrame:
    sellers, _, sales = _gated_sales(accounts, listings, order_headers, order_lines, "pro", as_of)
    views = view_counts(item_views, listings.join(sellers, "seller_id", "left_semi"), as_of)
    part, recent = F.col("part"), F.col("recent_lines") > 0
    names = categories.select("category_id", "category_name", F.lit(True).alias("named"))
    # Categories of one name count as one; every other part keeps its sums.
    parts = sales_parts(sales, ["order_id", "buyer_id", "category_id", "month_start"], as_of).join(
        names, "category_id", "left").groupBy("seller_id", "part", "named", "category_name", "month_start").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(recent).alias("recent_groups"), F.count_if(F.col("lines") > 1).alias("repeated"),
        F.sum("revenue").alias("revenue"), F.sum("recent_revenue").alias("recent_revenue"),
    )
    sold = F.col("recent_revenue")
    best_first = F.struct(sold.isNull(), -sold, "category_name")
    month = F.struct("month_start", F.date_format("month_start", "MMM").alias("month"), F.col("revenue").cast("double").alias("revenue"))
    measures = parts.groupBy("seller_id").agg(
        F.sum(F.when(part == "order_id", F.col("recent_groups"))).alias("orders"),
        F.sum(F.when(part == "order_id", sold)).cast("double").alias("recent_revenue"),
        F.sum(F.when(part == "buyer_id", F.col("groups"))).alias("buyers"),
        F.sum(F.when(part == "buyer_id", F.col("repeated"))).alias("repeat_buyers"),
        F.min_by(F.struct("category_name", sold.cast("double").alias("revenue")),
                 F.when((part == "category_id") & F.col("named") & (F.col("recent_groups") > 0), best_first)).alias("top"),
        F.sort_array(F.collect_list(F.when((part == "month_start") & F.col("month_start").isNotNull(), month))).alias("months"),
    )
    v, o = F.coalesce("views", F.lit(0)).cast("bigint"), F.coalesce("orders", F.lit(0))
    empty = F.array().cast("array<struct<month:string,revenue:double>>")
    return sellers.join(views, "seller_id", "left").join(measures, "seller_id", "left").select(
        "seller_id",
        F.when(v > 0, round_half_away(o / v * 100, 2)).alias("conversion_rate"),
        F.when(o > 0, round_half_away(F.coalesce("recent_revenue", F.lit(0.0)) / o, 2)).otherwise(F.lit(0.0)).alias("average_order_value"),
        v.alias("views_to_sales"),
        F.coalesce(round_half_away(F.col("repeat_buyers") / F.col("buyers") * 100, 1), F.lit(0.0)).alias("repeat_buyer_rate"),
        F.col("top.category_name").alias("top_category"),
        F.col("top.revenue").alias("top_category_revenue"),
        F.coalesce(F.transform("months", lambda m: F.struct(m["month"].alias("month"), m["revenue"].alias("revenue"))), empty).alias(
            "revenue_by_month"),
    )


def enterprise_report(accounts, listings, order_headers, order_lines, as_of) -> DataFrame:
    sellers, facts, sales = _gated_sales(accounts, listings, order_headers, order_lines, "enterprise", as_of)
    gated_listings = listings.join(sellers, "seller_id", "left_semi")
    buyer, month = F.col("part") == "buyer_id", F.col("part") == "month_start"
    parts = sales_parts(sales, ["buyer_id", "month_start"], as_of).withColumns(
        {"t": F.when(month, _epoch("month_start")), "y": F.when(month, F.col("revenue").cast("double"))})
    left = F.col("earlier") & ~F.coalesce("later", F.lit(False))
    measures = _fit_months(
        parts.groupBy("seller_id"), F.count_if(buyer).alias("unique_buyers"),
        F.sum(F.when(buyer, F.col("revenue"))).cast("double").alias("spent"),
        F.count_if(buyer & F.col("buyer_id").isNotNull() & left).alias("churn_risk_count"),
    )
    turnover = inventory_turnover(gated_listings)
    position = competitive_position(sellers, facts, gated_listings, as_of)
    return sellers.join(measures, "seller_id", "left").join(turnover, "seller_id", "left").join(position, "seller_id", "left").select(
        "seller_id",
        F.coalesce(_next_quarter(), F.lit(0.0)).alias("forecast_next_quarter"),
        F.coalesce(round_half_away(F.col("spent") / F.col("unique_buyers"), 2), F.lit(0.0)).alias("customer_lifetime_value"),
        F.coalesce("unique_buyers", F.lit(0)).cast("bigint").alias("unique_buyers"),
        F.coalesce("churn_risk_count", F.lit(0)).cast("bigint").alias("churn_risk_count"),
        F.coalesce("inventory_turnover_days", F.lit(0)).cast("bigint").alias("inventory_turnover_days"),
        F.coalesce("competitive_position", F.lit("emerging")).alias("competitive_position"),
        F.coalesce("market_share_segment", F.lit(0.0)).alias("market_share_segment"),
    )
