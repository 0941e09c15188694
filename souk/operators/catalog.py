"""Catalog reads: listings with sellers, nested details, recommendations, lookups.

Child rows (tags, reviews) are aggregated per listing before they meet the
listings table, so a listing with many children still joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators.ranking import positions, top_per_group
from souk.session import stored
from souk.sources import requests as R


def catalog_with_sellers(listings: DataFrame, accounts: DataFrame) -> DataFrame:
    names = accounts.select(F.col("user_id").alias("seller_id"), F.col("user_name").alias("seller_user_name"))
    return listings.join(names, "seller_id", "left").select(
        "item_id", "item_name", "price", "quantity_available", "seller_id", "seller_user_name"
    )


def item_details(listings: DataFrame, listing_tags: DataFrame, tags: DataFrame, reviews: DataFrame) -> DataFrame:
    tag_names = (
        listing_tags.join(tags, "tag_id")
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list("tag_name")).alias("tag_names"))
    )
    # Newest first, ties by review id: sort on (negated day, id) inside the aggregate.
    nested = (
        reviews.groupBy("item_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.unix_date("review_date")).alias("k"),
                        "review_id", "user_name", "rating", "review", "review_date",
                    )
                )
            ).alias("r")
        )
        .select(
            "item_id",
            F.transform(
                "r",
                lambda x: F.struct(
                    x["review_id"].alias("review_id"), x["user_name"].alias("user_name"),
                    x["rating"].alias("rating"), x["review"].alias("review"),
                    x["review_date"].alias("review_date"),
                ),
            ).alias("reviews"),
        )
    )
    empty_reviews = F.array().cast(
        "array<struct<review_id:string,user_name:string,rating:smallint,review:string,review_date:date>>"
    )
    return (
        listings.select("item_id", "item_name")
        .join(tag_names, "item_id", "left")
        .join(nested, "item_id", "left")
        .select(
            "item_id", "item_name",
            F.coalesce("tag_names", F.array().cast("array<string>")).alias("tag_names"),
            F.coalesce("reviews", empty_reviews).alias("reviews"),
        )
    )


#: Tag lists up to this length are looked up by their subsets: at most 255 each.
FEW_TAGS = 8


def recommend(requests: DataFrame, listings: DataFrame, listing_tags: DataFrame, tags: DataFrame,
              categories: DataFrame, k: int = 10) -> DataFrame:
    """Per request (request_id, category_name, tags array): listings of the category
    sharing the most requested tags, ranked by match count then item id.

    Requests for the same tags are answered once, and listings with the same category and tags
    compete as one set that offers its first k items. For every subset of a listing's tags, the
    first k listings that have all of them are kept; a request looks up the subsets of its own tags.
    No other listing can be among its first k, so requests never meet all listings of a popular tag.
    Only where a request or a listing has more than FEW_TAGS tags, shared tags are counted pair by pair.
    """
    wanted = (
        requests.select("request_id", "category_name", F.explode(F.array_distinct("tags")).alias("tag_name"))
        .join(tags, "tag_name").groupBy("request_id", "category_name").agg(F.sort_array(F.collect_set("tag_id")).alias("asked"))
    )
    wanted = stored(wanted, "wanted-tags")
    tag_sets = listing_tags.groupBy("item_id").agg(F.sort_array(F.collect_set("tag_id")).alias("tag_set"))
    items = tag_sets.join(listings.select("item_id", "category_id"), "item_id").filter(F.col("category_id").isNotNull())
    offers = stored(top_per_group(items, ["category_id", "tag_set"], [F.col("item_id").asc()], k=k), "tag-set-offers")

    question = ["category_name", "asked"]
    named = categories.select("category_name", "category_id").distinct()
    questions = wanted.groupBy(*question).agg(F.min("request_id").alias("asker"))
    asked = questions.join(named, "category_name").select("asker", "category_id", F.col("asked").alias("tag_set"))
    few = F.size("tag_set") <= FEW_TAGS
    found = (
        _by_subset(asked.filter(few), offers.filter(few), k)
        .unionByName(_by_shared_tags(asked.filter(~few), offers, k))
        .unionByName(_by_shared_tags(asked.filter(few), offers.filter(~few), k))
    )
    # All of a question's lists meet in one place, where they are unpacked, counted and ranked.
    matches = (
        found.repartition("asker").select("asker", "match_count", F.explode("item_ids").alias("item_id"))
        .groupBy("asker", "item_id").agg(F.max("match_count").alias("match_count"))
    )
    answers = top_per_group(matches, ["asker"], [F.col("match_count").desc(), F.col("item_id").asc()], k=k, name="rank")
    shown = answers.join(listings.select("item_id", "item_name", "price", "image_url"), "item_id")
    return wanted.join(questions, question).join(shown, "asker").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "item_id", "item_name", "price", "image_url",
        F.col("match_count").cast("bigint").alias("match_count"),
    )


def _by_subset(asked: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """Per asker and subset of its tags, the first k items that have all of them."""
    size = F.size("tag_set")
    subsets = F.transform(
        F.sequence(F.lit(1), F.pow(F.lit(2), size).cast("int") - 1),
        lambda chosen: F.filter(F.col("tag_set"), lambda _, i: F.getbit(chosen, i) == 1),
    )
    # The stored offers are few and small files, but each row becomes many here.
    spread = offers.repartition(int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions")), "item_id")
    having = top_per_group(
        spread.select("category_id", "item_id", F.explode(subsets).alias("shared")),
        ["category_id", "shared"], [F.col("item_id").asc()], k=k,
    ).groupBy("category_id", "shared").agg(F.collect_list("item_id").alias("item_ids"))
    return asked.select("asker", "category_id", F.explode(subsets).alias("shared")).join(having, ["category_id", "shared"]).select(
        "asker", F.size("shared").cast("long").alias("match_count"), "item_ids")


def _by_shared_tags(asked: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """Each asker's first k items, found by counting the tags it shares with every set of tags on offer."""
    kind = ["category_id", "tag_set"]
    sets = offers.select(*kind).distinct().withColumn("tag_id", F.explode("tag_set"))
    tags = asked.select("asker", "category_id", F.explode("tag_set").alias("tag_id"))
    shared = tags.join(sets, ["category_id", "tag_id"]).groupBy("asker", *kind).agg(F.count(F.lit(1)).alias("match_count"))
    best = top_per_group(shared.join(offers, kind), ["asker"], [F.col("match_count").desc(), F.col("item_id").asc()], k=k)
    return best.select("asker", "match_count", F.array("item_id").alias("item_ids"))


def recommendation_requests(log: DataFrame) -> DataFrame:
    """Parsed POST /items/recommendations requests: category name and tag list (exact)."""
    req = R.requests(log, "/items/recommendations", "POST")
    v = F.col("v")
    return req.filter(J.is_object(v)).select(
        "request_id",
        J.string(v, "$.categoryName").alias("category_name"),
        F.coalesce(J.string_array(v, "$.tags"), F.array().cast("array<string>")).alias("tags"),
    )


def resolve_names(listings: DataFrame) -> DataFrame:
    return listings.groupBy("item_name").agg(
        F.min("item_id").alias("item_id"), F.count(F.lit(1)).alias("listings")
    )


def seller_items(listings: DataFrame, accounts: DataFrame) -> DataFrame:
    return listings.join(
        accounts.select(F.col("user_id").alias("seller_id")), "seller_id", "left_semi"
    ).select("seller_id", "item_id", "item_name", "price", (F.col("quantity_available") == 0).alias("sold_out"))


def item_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    existing = reviews.join(listings.select("item_id"), "item_id", "left_semi")
    ranked = positions(existing, ["item_id"], -F.unix_date("review_date"), [F.col("review_id").asc()])
    return ranked.select(
        "item_id", F.col("position").cast("int"), "review_id", "rating", "review", "review_date"
    )


def order_history(order_headers: DataFrame) -> DataFrame:
    roles = order_headers.select(
        "order_id", "issue_date", "status",
        F.explode(
            F.array(
                F.struct(F.lit("buyer").alias("role"), F.col("buyer_id").alias("user_id")),
                F.struct(F.lit("seller").alias("role"), F.col("seller_id").alias("user_id")),
            )
        ).alias("r"),
    ).select("order_id", "issue_date", "status", "r.role", "r.user_id").filter(F.col("user_id").isNotNull())
    ranked = positions(roles, ["user_id", "role"], -F.unix_date("issue_date"), [F.col("order_id").asc()])
    return ranked.select("user_id", "role", F.col("position").cast("int"), "order_id", "issue_date", "status")


def saved_items(accounts: DataFrame) -> DataFrame:
    return accounts.select("user_id", F.posexplode("saved").alias("pos", "item_id")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("position"), "item_id"
    )


def lookup_path_ids(log: DataFrame, listings: DataFrame, order_headers: DataFrame) -> DataFrame:
    """For each distinct logged request with a path id: does the named row exist?"""
    rows = R.distinct_seq(log.filter(F.col("path_id").isNotNull())).select(
        "seq", "path_id",
        F.when(F.col("route").contains("{orderId}"), "order").otherwise("listing").alias("entity"),
    )
    known = (
        listings.select(F.lit("listing").alias("entity"), F.col("item_id").alias("path_id"))
        .unionByName(order_headers.select(F.lit("order").alias("entity"), F.col("order_id").alias("path_id")))
        .distinct()
        .withColumn("exists", F.lit(True))
    )
    return rows.join(known, ["entity", "path_id"], "left").select(
        "seq", "entity", "path_id", F.coalesce("exists", F.lit(False)).alias("exists")
    )


def log_item_views(item_views: DataFrame, listings: DataFrame) -> DataFrame:
    """Views of existing listings by anyone but the listing's seller."""
    owners = listings.select("item_id", F.col("seller_id").alias("_seller"))
    return (
        item_views.join(owners, "item_id")
        .filter(
            F.col("viewer_id").isNull() | F.col("_seller").isNull() | (F.col("viewer_id") != F.col("_seller"))
        )
        .select("view_id", "item_id", "viewer_id", "viewed_at")
    )
