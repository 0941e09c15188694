"""Account changes and session audits from the request log.

Sequential "last write wins" rules become per-field aggregates: the latest
accepted change by seq that touches a field decides it (max_by). Only profile
edits are walked in order, because an address can pass from one account to another.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.ids import derived_id, token_hash
from souk.functions.timeutil import day, parse_instant
from souk.operators import payments as P
from souk.operators.graph import components
from souk.session import stored
from souk.sources import requests as R

PROFILE_FIELDS = ["user_name", "email", "biography"]
PAID_TIERS = ["pro", "enterprise"]


def sign_ups(log: DataFrame) -> DataFrame:
    """Logged sign-ups with the id of the account they ask for; `reason` tells why one can't be read."""
    v = F.col("v")
    email, name = J.string(v, "$.email"), J.string(v, "$.username")
    filled = ((F.length(email) > 0) & (F.length(name) > 0)).eqNullSafe(F.lit(True))
    return R.requests(log, "/auth/register", "POST").select(
        "request_id", "seq", "ts", email.alias("email"), name.alias("user_name"),
        derived_id("account", F.col("request_id")).alias("user_id"),
        F.when(~J.is_object(v), "bad_json").when(~filled, "missing").alias("reason"),
    )


def register_accounts(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of every sign-up against the stored accounts: the first for a free address wins."""
    existing = accounts.select("email", F.lit(True).alias("_exists")).distinct()
    req = sign_ups(log).join(existing, "email", "left").withColumn(
        "_pre", F.coalesce("reason", F.when(F.col("_exists").isNotNull(), F.lit("taken"))))
    first = req.filter(F.col("_pre").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    reason = F.coalesce(F.col("_pre"), F.when(F.col("seq") != F.col("_first"), F.lit("taken")))
    return req.join(first, "email", "left").select(
        "request_id", "email", "user_name",
        F.when(reason.isNull(), "created").otherwise("rejected").alias("status"), reason.alias("reason"),
        F.when(reason.isNull(), F.col("user_id")).alias("user_id"), F.col("ts").alias("created_at"),
    )


def new_accounts(accepted: DataFrame) -> DataFrame:
    """Account rows for accepted sign-ups: tier free, empty saved list, no credentials."""
    return accepted.select(
        "user_id", "user_name", F.lit(None).cast("string").alias("biography"), "email",
        F.lit(False).alias("two_factor"), F.col("ts").alias("created_at"), F.lit("free").alias("subscription_tier"),
        F.lit(None).cast("string").alias("billing_customer_id"),
        F.lit(None).cast("string").alias("billing_subscription_id"),
        F.array().cast("array<string>").alias("saved"),
    )


def _field_change(v: Column, name: str) -> tuple[Column, Column]:
    """(touches, value): a present string sets it, a present null clears it."""
    is_str = J.is_string(v, f"$.{name}")
    is_null = J.is_null_value(v, f"$.{name}")
    return is_str | is_null, F.when(is_str, J.string(v, f"$.{name}"))


def _walk_accounts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the sign-ups and edits of accounts that share addresses, in seq order."""
    before, now, reviewed, holders, touched = {}, {}, {}, defaultdict(set), set()
    rows = pdf.astype(object).where(pdf.notna(), None)
    for r in rows[rows.seq.isna()].itertuples():
        before[r.user_id] = {name: getattr(r, name) for name in PROFILE_FIELDS}
        now[r.user_id], reviewed[r.user_id] = dict(before[r.user_id]), r.reviewed
        holders[r.email].add(r.user_id)
    for r in rows[rows.seq.notna()].sort_values("seq").itertuples():
        if "email" in r.sets and (r.email is None or holders[r.email] - {r.user_id}):
            continue
        if r.signs_up:
            now[r.user_id] = {name: getattr(r, name) for name in PROFILE_FIELDS}
            holders[r.email].add(r.user_id)
            touched.add(r.user_id)
            continue
        mine = now[r.user_id]
        new = {name: getattr(r, name) for name in r.sets if getattr(r, name) != mine[name]}
        if "user_name" in new and reviewed[r.user_id]:
            continue
        if "email" in new:
            holders[mine["email"]].discard(r.user_id)
            holders[r.email].add(r.user_id)
        if "user_name" in new:
            reviewed[r.user_id] = r.reviewed
        if new:
            mine.update(new)
            touched.add(r.user_id)

    def changed(user):
        return sorted(n for n in PROFILE_FIELDS if now[user][n] != before[user][n]) if user in before else None

    return pd.DataFrame([(u, *(now[u][n] for n in PROFILE_FIELDS), changed(u)) for u in sorted(touched)],
                        columns=["user_id", *PROFILE_FIELDS, "changed"])


def _without_hopeless(rows: DataFrame) -> DataFrame:
    """Drop requests for an address that its owner surely keeps, so a popular address gathers no group.

    Owners surely keep an address if they ask for no other: the stored holder, or, for a free
    address, whoever asks first, unless that request also sets a name and might fail for it.
    """
    asks = rows.filter(F.col("email").isNotNull())
    stored_row = F.col("seq").isNull()
    wishes = asks.filter(~stored_row).groupBy("user_id").agg(F.min("email").alias("low"), F.max("email").alias("high"))
    stays = F.coalesce((F.col("low") == F.col("email")) & (F.col("high") == F.col("email")), F.lit(True))
    sure = stays & (F.col("signs_up") | ~F.array_contains("sets", "user_name"))
    holder = F.when(stored_row & stays, F.col("user_id"))
    owners = asks.join(wishes, "user_id", "left").groupBy("email").agg(
        F.min(holder).alias("_one"), F.max(holder).alias("_other"), F.bool_or(stored_row).alias("_held"),
        F.min_by(F.when(sure, F.col("user_id")), "seq").alias("_first"),
    ).select("email", F.coalesce("_one", F.when(~F.col("_held"), F.col("_first"))).alias("_owner"),
             F.coalesce("_other", F.when(~F.col("_held"), F.col("_first"))).alias("_owner_too"))
    someone_else = (F.col("_owner") != F.col("user_id")) | (F.col("_owner_too") != F.col("user_id"))
    return rows.join(owners, "email", "left").filter(stored_row | ~F.coalesce(someone_else, F.lit(False))).select(rows.columns)


def replay_profiles(log: DataFrame, accounts: DataFrame, reviews: DataFrame, joining: DataFrame | None = None) -> DataFrame:
    """Final profile of every account that an accepted edit changed or, if `joining` has readable
    sign-ups, that one of them created (`changed` is NULL there).

    An edit is refused whole if it clears the address, takes one that another account has at that
    moment, or renames an account whose name stands on reviews; a sign-up, if another account has
    its address then. Only accounts that share addresses, by what they have or ask for, depend on
    each other; each such group is one walk, after requests that can't succeed are dropped.
    """
    req = R.requests(log, "/profile", "PATCH").join(accounts.select("user_id"), "user_id", "left_semi").filter(
        J.is_object(F.col("v")))
    changes = {name: _field_change(F.col("v"), name) for name in PROFILE_FIELDS}
    sets = F.filter(F.array(*[F.when(touch, F.lit(n)) for n, (touch, _) in changes.items()]), lambda x: x.isNotNull())
    edits = req.select("user_id", "seq", *[value.alias(n) for n, (_, value) in changes.items()], sets.alias("sets"),
                       F.lit(False).alias("signs_up"))
    if joining is not None:
        edits = edits.unionByName(joining.select(
            "user_id", "seq", "user_name", "email", F.lit(None).cast("string").alias("biography"),
            F.array(F.lit("user_name"), F.lit("email")).alias("sets"), F.lit(True).alias("signs_up")))
    asked = edits.select("email").filter(F.col("email").isNotNull()).distinct()
    held = accounts.join(edits.select("user_id").distinct(), "user_id", "left_semi").unionByName(
        accounts.join(asked, "email", "left_semi").select(accounts.columns)).dropDuplicates(["user_id"])
    held = held.select("user_id", F.lit(None).cast("long").alias("seq"), *PROFILE_FIELDS,
                       F.array().cast("array<string>").alias("sets"), F.lit(False).alias("signs_up"))
    names = reviews.select("user_name").distinct().withColumn("_on_review", F.lit(True))
    rows = stored(_without_hopeless(held.unionByName(edits)).join(names, "user_name", "left").withColumn(
        "reviewed", F.coalesce("_on_review", F.lit(False))).drop("_on_review"), "profile-edits")
    user = F.concat(F.lit("user "), "user_id")
    links = rows.filter(F.col("email").isNotNull()).select(user.alias("a"), F.concat(F.lit("email "), "email").alias("b"))
    grouped = rows.withColumn("node", user).join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    fields = ", ".join(f"{n} string" for n in PROFILE_FIELDS)
    return grouped.drop("node").groupBy("root").applyInPandas(_walk_accounts, f"user_id string, {fields}, changed array<string>")


def apply_profile_patches(log: DataFrame, accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Final profile of every stored account that an accepted edit changed, as if nobody signed up meanwhile."""
    return replay_profiles(log, accounts, reviews)


def delete_accounts(
    requests: DataFrame, accounts: DataFrame, listings: DataFrame, order_headers: DataFrame, reviews: DataFrame,
    refresh_tokens: DataFrame, item_views: DataFrame,
) -> DataFrame:
    """Outcome of every deletion request. Accounts that listings, orders or reviews still name stay;
    of several requests for one account, the earliest deletes it and the others find it gone."""
    asked = requests.select("user_id").filter(F.col("user_id").isNotNull()).distinct()

    def count(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.select(F.col(column).alias("user_id")).join(asked, "user_id", "left_semi").groupBy("user_id").agg(
            F.count("*").alias(name))

    uses = [(listings, "seller_id", 1), (order_headers, "buyer_id", 2), (order_headers, "seller_id", 2), (reviews, "user_id", 3)]
    used = reduce(DataFrame.unionByName, [t.select(F.col(c).alias("user_id"), F.lit(n).alias("use")) for t, c, n in uses])
    used = used.join(asked, "user_id", "left_semi").groupBy("user_id").agg(F.min("use").alias("use"))
    turn = F.struct("requested_at", "request_id")
    first = requests.groupBy("user_id").agg(F.min(turn).alias("first"))
    known = accounts.select("user_id", F.lit(True).alias("known")).distinct()
    j = requests
    for other in (known, used, first, count(refresh_tokens, "user_id", "tokens"), count(item_views, "viewer_id", "views")):
        j = j.join(other, "user_id", "left")
    reason = (
        F.when(F.col("known").isNull(), "unknown").when(F.col("use") == 1, "has_listings").when(F.col("use") == 2, "has_orders")
        .when(F.col("use") == 3, "has_reviews").when(turn != F.col("first"), "unknown")
    )
    removed = [F.when(reason.isNull(), F.coalesce(n, F.lit(0))).otherwise(0).cast("long") for n in ("tokens", "views")]
    return j.select("request_id", "user_id", F.when(reason.isNull(), "deleted").otherwise("refused").alias("status"),
                    reason.alias("reason"), removed[0].alias("tokens_removed"), removed[1].alias("views_anonymised"))


def save_items(log: DataFrame, accounts: DataFrame, listings: DataFrame) -> DataFrame:
    req = R.requests(log, "/saved", "POST")
    req = req.select("user_id", "seq", J.string(F.col("v"), "$.itemId").alias("item_id"))
    req = req.join(accounts.select("user_id"), "user_id", "left_semi").join(
        listings.select("item_id"), "item_id", "left_semi"
    )
    new = req.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("seq", "item_id"))).alias("_n"))
    j = accounts.select("user_id", "saved").join(new, "user_id")
    added = F.array_distinct(F.transform("_n", lambda x: x["item_id"]))
    fresh = F.filter(added, lambda x: ~F.array_contains(F.col("saved"), x))
    return j.select("user_id", F.concat(F.col("saved"), fresh).alias("saved"))


SUBSCRIPTION_COLUMNS = ["subscription_tier", "billing_customer_id", "billing_subscription_id"]


def tier_changes(events: DataFrame, patches: DataFrame) -> DataFrame:
    """Valid tier changes: (user_id, ts, seq, tier, sets_customer, customer, sets_subscription, subscription).

    `events` are parsed webhooks, `patches` tier requests with their body as `v`, each once.
    """
    v = F.col("v")
    obj = "$.data.object"
    is_delete = F.col("event_type") == P.SUBSCRIPTION_DELETED
    hooks = events.filter(F.col("route") == "subscription").select(
        J.string(v, f"{obj}.metadata.userId").alias("user_id"), "ts", "seq",
        F.when(is_delete, F.lit("free")).otherwise(J.string(v, f"{obj}.metadata.tier")).alias("tier"),
        (~is_delete).alias("sets_customer"),
        J.string(v, f"{obj}.customer").alias("customer"),
        F.lit(True).alias("sets_subscription"),
        F.when(~is_delete, J.string(v, f"{obj}.subscription")).alias("subscription"),
        is_delete.alias("_delete"),
    )
    hooks = hooks.filter(F.col("_delete") | F.col("tier").isin(PAID_TIERS)).drop("_delete")
    patches = patches.select(
        "user_id", "ts", "seq", J.string(F.col("v"), "$.tier").alias("tier"),
        F.lit(False).alias("sets_customer"), F.lit(None).cast("string").alias("customer"),
        F.lit(False).alias("sets_subscription"), F.lit(None).cast("string").alias("subscription"),
    ).filter(F.col("tier").isin(["free"] + PAID_TIERS))
    return hooks.unionByName(patches)


def latest_subscriptions(changes: DataFrame) -> DataFrame:
    """For each user, the last tier and billing ids that were set, and whether the ids were set at all."""
    order = F.struct("ts", "seq")
    return changes.groupBy("user_id").agg(
        F.max_by("tier", order).alias("_tier"),
        F.bool_or("sets_customer").alias("_c"),
        F.max_by("customer", F.when(F.col("sets_customer"), order)).alias("_customer"),
        F.bool_or("sets_subscription").alias("_s"),
        F.max_by("subscription", F.when(F.col("sets_subscription"), order)).alias("_subscription"),
    )


def with_subscriptions(accounts: DataFrame, latest: DataFrame) -> DataFrame:
    """SUBSCRIPTION_COLUMNS of every account; fields that nothing set keep their stored value."""
    return accounts.join(latest, "user_id", "left").select(
        "user_id",
        F.coalesce("_tier", "subscription_tier").alias("subscription_tier"),
        F.when(F.coalesce("_c", F.lit(False)), F.col("_customer")).otherwise(F.col("billing_customer_id")).alias(
            "billing_customer_id"
        ),
        F.when(F.coalesce("_s", F.lit(False)), F.col("_subscription")).otherwise(
            F.col("billing_subscription_id")
        ).alias("billing_subscription_id"),
    )


def replay_subscriptions(log: DataFrame, accounts: DataFrame) -> DataFrame:
    changes = tier_changes(P.route_events(log), R.requests(log, "/v1/users/subscription", "PATCH"))
    return with_subscriptions(accounts, latest_subscriptions(changes))


# ------------------------------------------------------------------ sessions

def active_sessions(tokens: DataFrame, as_of) -> DataFrame:
    d = day(parse_instant(as_of))
    return tokens.filter(~F.col("revoked") & (F.col("expires") > d)).select(
        "token_id", "user_id", "session_id", "device_info", "created", "expires"
    )


def token_reuse(tokens: DataFrame, log: DataFrame) -> DataFrame:
    """Sessions where a refresh token was presented after being revoked or already used.

    Every presentation of a revoked token is a reuse; otherwise all but the first
    (by ts, seq). Found with aggregates per token (no window), so a token presented
    very often is reduced map-side.
    """
    pres = R.requests(log, "/auth/refresh", "POST").select(
        "ts", "seq", token_hash(J.string(F.col("v"), "$.refreshToken")).alias("token_hash")
    )
    j = pres.join(tokens.select("token_hash", "token_id", "user_id", "session_id", "revoked"), "token_hash")
    first = j.groupBy("token_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    marked = j.join(first, "token_id").filter(
        F.col("revoked") | (F.struct("ts", "seq") != F.col("_first"))
    )
    return marked.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("ts").alias("first_reuse_at"),
        F.count(F.lit(1)).alias("reuses"),
    )


def retire_sessions(tokens: DataFrame, log: DataFrame, as_of) -> DataFrame:
    d = day(parse_instant(as_of))
    logouts = R.for_route(log, "/auth/logout", "POST").select(
        token_hash(J.string(J.parse(F.col("body")), "$.refreshToken")).alias("token_hash")
    ).filter(F.col("token_hash").isNotNull()).distinct().withColumn("_by_token", F.lit(True))
    everywhere = R.for_route(log, "/auth/logout-all", "POST").select("user_id").filter(
        F.col("user_id").isNotNull()
    ).distinct().withColumn("_by_user", F.lit(True))
    flagged = token_reuse(tokens, log).select("session_id").withColumn("_by_session", F.lit(True))
    j = (
        tokens.filter(F.col("expires") >= d)
        .join(logouts, "token_hash", "left")
        .join(everywhere, "user_id", "left")
        .join(flagged, "session_id", "left")
    )
    revoked = F.col("revoked") | F.col("_by_token").isNotNull() | F.col("_by_user").isNotNull() | F.col(
        "_by_session"
    ).isNotNull()
    return j.select("token_id", "user_id", "session_id", "expires", revoked.alias("revoked"))
