"""Write the tables that the logged changes produce.

Each function reads the current tables from `root`, applies one family of
logged changes, and writes complete new tables under `target` (tables it does
not change are not copied). Nothing is updated in place: a rerun writes the
same tables again, because every new id is derived from request ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.ids import derived_id
from souk.operators import accounts as U
from souk.operators import listings as LS
from souk.operators import orderlog as OL
from souk.operators import orders as O
from souk.operators import requestlog as RL
from souk.plans.accounts import SESSION_AS_OF, delete_accounts
from souk.plans.carts import redeem_vouchers
from souk.plans.orders import order_changes
from souk.session import prepare, stored
from souk.sources.publishing import publish
from souk.sources.schemas import SCHEMAS
from souk.sources.tables import read_table, write_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def _replace(base: DataFrame, changed: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows of `base` with `cols` replaced from `changed` where the key matches."""
    ch = changed.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    j = base.join(ch, key, "left")
    return j.select(
        *[F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols
          else F.col(c) for c in base.columns]
    )


def apply_account_changes(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Sign-ups, profile edits, saved lists and subscription changes into a new accounts table.

    Sign-ups and edits are judged together in the order they came, so no two accounts get one
    address; sign-ups that create no account are written next to it with their reason.
    """
    log, accounts, listings, reviews = _t(spark, root, "api_requests", "accounts", "listings", "reviews")
    asked = U.sign_ups(log)
    profiles = stored(U.replay_profiles(log, accounts, reviews, asked.filter(F.col("reason").isNull())), "profiles")
    joined = profiles.filter(F.col("changed").isNull()).select("user_id")
    out = _replace(accounts, profiles.filter(F.col("changed").isNotNull()), "user_id", ["user_name", "email", "biography"])
    out = _replace(out, U.save_items(log, accounts, listings), "user_id", ["saved"])
    out = _replace(out, U.replay_subscriptions(log, accounts), "user_id",
                   ["subscription_tier", "billing_customer_id", "billing_subscription_id"])
    created = U.new_accounts(asked.join(joined, "user_id", "left_semi"))
    out = out.unionByName(created.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["accounts"].fields]))
    refused = asked.join(joined, "user_id", "left_anti").select(
        "request_id", "seq", "email", "user_name", F.coalesce("reason", F.lit("taken")).alias("reason"))
    return {"accounts": write_table(out, target, "accounts"),
            "refused_sign_ups": write_table(refused, target, "refused_sign_ups")}


def apply_account_deletions(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Accounts and sessions without the deleted accounts; their views stay, without a viewer."""
    accounts, tokens, views = _t(spark, root, "accounts", "refresh_tokens", "item_views")
    gone = stored(delete_accounts(spark, root).filter("status = 'deleted'").select("user_id").distinct(), "deleted-accounts")
    cleared = views.join(gone.select(F.col("user_id").alias("viewer_id"), F.lit(True).alias("_gone")), "viewer_id", "left").withColumn(
        "viewer_id", F.when(F.col("_gone").isNull(), F.col("viewer_id")))
    return {
        "accounts": write_table(accounts.join(gone, "user_id", "left_anti").select(accounts.columns), target, "accounts"),
        "refresh_tokens": write_table(tokens.join(gone, "user_id", "left_anti").select(tokens.columns), target, "refresh_tokens"),
        "item_views": write_table(cleared.select(views.columns), target, "item_views"),
    }


def apply_session_retention(spark: SparkSession, root: str, target: str, as_of: str = SESSION_AS_OF) -> dict[str, str]:
    """Refresh tokens after logouts and reuse audits, without expired rows."""
    tokens, log = _t(spark, root, "refresh_tokens", "api_requests")
    kept = U.retire_sessions(tokens, log, as_of).select("token_id", F.col("revoked").alias("_revoked"))
    out = tokens.join(kept, "token_id").withColumn("revoked", F.col("_revoked")).drop("_revoked")
    return {"refresh_tokens": write_table(out.select(*tokens.columns), target, "refresh_tokens")}


def apply_order_time_backfill(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    (headers,) = _t(spark, root, "order_headers")
    filled = O.backfill_order_times(headers).select("order_id", "created_at")
    out = _replace(headers, filled, "order_id", ["created_at"])
    return {"order_headers": write_table(out, target, "order_headers")}


def apply_deletions(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Listings, orders, lines and views after the logged deletions and their cascades."""
    log, listings, listing_tags, reviews, headers, lines, views = _t(
        spark, root, "api_requests", "listings", "listing_tags", "reviews", "order_headers", "order_lines",
        "item_views",
    )
    outcomes = RL.deletion_requests(log, listings, listing_tags, reviews, headers, lines)
    tables = RL.apply_deletions(outcomes, listings, headers, lines, views)
    return {name: write_table(df, target, name) for name, df in tables.items()}


def apply_listing_ingest(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Valid listing requests appended as listings, new categories and tags added,
    listing-tag links written; invalid requests quarantined with their reason."""
    from souk.operators import listings as L

    log, listings, categories, tags, links = _t(spark, root, "api_requests", "listings", "categories", "tags",
                                                "listing_tags")
    new = L.ingest_listings(log).persist()
    cats = L.extend(categories, "category_id", "category_name",
                    new.select(F.col("category_name").alias("name")), "category")
    tag_rows = L.extend(tags, "tag_id", "tag_name", new.select(F.explode("tags").alias("name")), "tag")
    cat_ids = cats.select(F.col("name").alias("category_name"), F.col("id").alias("category_id"))
    added = new.join(cat_ids, "category_name", "left").select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["listings"].fields]
    )
    tag_ids = tag_rows.select(F.col("name").alias("tag_name"), F.col("id").alias("tag_id"))
    new_links = new.select("item_id", F.explode("tags").alias("tag_name")).join(tag_ids, "tag_name").select(
        "tag_id", "item_id"
    )
    # Whatever became no listing: refused, sent by nobody, or with a price or stock too large to store.
    quarantine = L.listing_requests(log).join(new.select("request_id"), "request_id", "left_anti").select(
        "request_id", "seq", "route", "user_id", "body",
        F.coalesce("reason", F.when(F.col("user_id").isNull(), "no_seller"), F.lit("unstorable")).alias("reason"),
    )
    return {
        "listings": write_table(listings.unionByName(added), target, "listings"),
        "categories": write_table(cats.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
                                  target, "categories"),
        "tags": write_table(tag_rows.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name")),
                            target, "tags"),
        "listing_tags": write_table(links.unionByName(new_links).distinct(), target, "listing_tags"),
        "listing_request_quarantine": write_table(quarantine, target, "listing_request_quarantine"),
    }


def apply_tag_changes(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Listing-tag links after the logged additions and removals, creating unknown tags.
    Replaying the same log on the written tables changes nothing."""
    from souk.operators import listings as L

    log, listings, links, tags = _t(spark, root, "api_requests", "listings", "listing_tags", "tags")
    final = L.apply_tag_requests(log, listings, links, tags)
    extended = L.extend(tags, "tag_id", "tag_name", final.select(F.col("tag_name").alias("name")), "tag")
    tag_ids = extended.select(F.col("name").alias("tag_name"), F.col("id").alias("tag_id"))
    return {
        "tags": write_table(extended.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name")),
                            target, "tags"),
        "listing_tags": write_table(final.join(tag_ids, "tag_name").select("tag_id", "item_id").distinct(),
                                    target, "listing_tags"),
    }


def _typed(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of table `name`; those that `df` lacks are NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


def apply_listing_edits(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Listings after the logged edits, and categories with the names that edits brought in."""
    log, listings, categories = _t(spark, root, "api_requests", "listings", "categories")
    edited = stored(LS.apply_item_patches(log, listings, categories), "edited-listings")
    named = LS.extend(categories, "category_id", "category_name", edited.select(F.col("category_name").alias("name")), "category")
    named = named.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    changed = edited.join(named, "category_name", "left")
    fields = ["item_name", "price", "quantity_available", "description", "category_id", "last_updated"]
    return {
        "listings": write_table(_typed(_replace(listings, changed, "item_id", fields), "listings"), target, "listings"),
        "categories": write_table(named, target, "categories"),
    }


def apply_published_drafts(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Published drafts appended to the listings, with their tag links. Other drafts are quarantined with their reason,
    also those without a title, and those with a price or stock that can't be stored."""
    log, listings, links, categories, tags = _t(spark, root, "api_requests", "listings", "listing_tags", "categories", "tags")
    drafts = stored(LS.draft_requests(log, categories, tags), "drafts")
    new = stored(drafts.filter("status = 'published' and title is not null").select(
        "request_id",
        derived_id("draft", F.col("request_id")).alias("item_id"), "seller_id", F.col("title").alias("item_name"), "description",
        F.col("price").try_cast("decimal(18,6)").alias("price"), F.col("quantity_available").try_cast("int").alias("quantity_available"),
        "category_id", "tag_ids", F.col("ts").alias("created_at"), F.col("ts").alias("last_updated"),
    ).filter("price is not null and quantity_available >= 0"), "published-drafts")
    left_out = drafts.join(new, "request_id", "left_anti").select("request_id", "seller_id", "ts", F.coalesce(
        "reason", F.when(F.col("title").isNull(), "no_title"), F.lit("unstorable")).alias("reason"))
    new = new.join(listings.select("item_id"), "item_id", "left_anti")  # published by an earlier run
    return {
        "listings": write_table(listings.unionByName(_typed(new, "listings")), target, "listings"),
        "listing_tags": write_table(links.unionByName(new.select(F.explode("tag_ids").alias("tag_id"), "item_id")), target, "listing_tags"),
        "draft_quarantine": write_table(left_out, target, "draft_quarantine"),
    }


def apply_direct_orders(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Accepted direct orders appended as headers and lines, their quantities taken from stock, and refused
    requests with their reason."""
    log, listings, headers, lines, accounts = _t(spark, root, "api_requests", "listings", "order_headers", "order_lines", "accounts")
    decided = OL.decide([OL.direct_changes(log, listings)], headers, lines, listings)
    tables = OL.resulting_tables(decided, headers, lines, listings, accounts)
    return {name: write_table(df, target, name) for name, df in tables.items()}


def apply_order_log(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Order headers, lines and stock after all logged direct orders, paid checkouts and amendments, with fees and the seller's
    tier on paid orders, and refused requests with their reason. The tables are published together: a run that stops
    leaves the earlier ones in place (see souk/sources/publishing.py)."""
    headers, lines, listings, accounts = _t(spark, root, "order_headers", "order_lines", "listings", "accounts")
    return publish(spark, target, OL.resulting_tables(order_changes(spark, root), headers, lines, listings, accounts))


def apply_voucher_uses(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Vouchers with the uses that accepted direct orders add."""
    (vouchers,) = _t(spark, root, "vouchers")
    changed = _replace(vouchers, redeem_vouchers(spark, root), "voucher_id", ["times_used"])
    return {"vouchers": write_table(_typed(changed, "vouchers"), target, "vouchers")}
