"""Requests judged on what earlier ones left, and values too large to store. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators.accounts import apply_profile_patches
from souk.operators.graph import components
from souk.plans.accounts import delete_accounts
from souk.plans.apply import apply_account_deletions
from souk.sources.tables import read_table
from support import data_root


def test_long_chain_is_one_group(spark):
    links = [(f"i{i:03}", f"i{i + 1:03}") for i in range(200)] + [("x", "y")]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert len(roots) == 201 and set(roots.values()) == {"i000", "x"}


def test_blank_category_is_not_trimmed(spark):
    v = spark.createDataFrame([('{"a": " "}',), ('{"a": ""}',)], "t string").select(F.parse_json("t").alias("v"))
    assert [r[0] for r in v.select(J.nonempty_string(F.col("v"), "$.a", trim="none")).collect()] == [True, False]


def _log(spark, route, method, rows):
    """Requests (seq, user, path id, body) of one route; request ids follow seq."""
    made = spark.createDataFrame(rows, "seq bigint, user_id string, path_id string, body string")
    at = F.lit("2024-01-01").cast("timestamp")
    return made.select(F.concat(F.lit("r"), "seq").alias("request_id"), "seq", at.alias("ts"), at.alias("logged_at"), "user_id",
                       F.lit(method).alias("method"), F.lit(route).alias("route"), "path_id", "body")


def test_profile_edits_see_earlier_ones(spark):
    fields = "user_id string, user_name string, email string, biography string"
    people = spark.createDataFrame([("a", "Ann", "a@x", None), ("b", "Bo", "b@x", "old"), ("c", "Cy", "c@x", None), ("d", "Di", "d@x", None)], fields)
    reviews = spark.createDataFrame([("Cy",)], "user_name string")
    log = _log(spark, "/profile", "PATCH", [
        (1, "a", None, '{"email": "new@x"}'), (2, "b", None, '{"email": "new@x", "biography": "lost"}'),  # taken just before
        (3, "b", None, '{"email": "a@x"}'),  # free since the first edit
        (4, "c", None, '{"user_name": "Other"}'), (5, "c", None, '{"user_name": "Cy", "biography": "hi"}'),  # named on a review
        (6, "d", None, '{"biography": "x"}'), (7, "d", None, '{"biography": null}'), (8, "d", None, '{"email": null}'), (9, "d", None, "{")])
    got = {r["user_id"]: tuple(r)[1:] for r in apply_profile_patches(log, people, reviews).collect()}
    assert got == {"a": ("Ann", "new@x", None, ["email"]), "b": ("Bo", "a@x", "old", ["email"]),
                   "c": ("Cy", "c@x", "hi", ["biography"]), "d": ("Di", "d@x", None, [])}


def test_deleted_accounts_leave_their_views(spark, tmp_path):
    root = data_root("sf0.01")
    written = apply_account_deletions(spark, root, str(tmp_path))
    outcome = delete_accounts(spark, root).agg(F.sum("tokens_removed"), F.sum("views_anonymised"), F.count_if(F.col("status") == "deleted")).first()
    before, after = {n: read_table(spark, root, n) for n in written}, {n: spark.read.parquet(path) for n, path in written.items()}
    assert before["refresh_tokens"].count() - after["refresh_tokens"].count() == outcome[0]
    assert before["item_views"].count() == after["item_views"].count()
    assert after["item_views"].filter("viewer_id IS NULL").count() - before["item_views"].filter("viewer_id IS NULL").count() == outcome[1]
    assert before["accounts"].count() - after["accounts"].count() == outcome[2] > 0
