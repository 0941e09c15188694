"""Account, subscription and session jobs over the tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import accounts as U
from souk.session import prepare
from souk.sources.tables import read_table, table_path

SESSION_AS_OF = "2024-12-31"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def register_accounts(spark: SparkSession, root: str) -> DataFrame:
    log, accounts = _t(spark, root, "api_requests", "accounts")
    return U.register_accounts(log, accounts).select("request_id", "email", "user_name", "status", "reason")


def apply_profile_patches(spark: SparkSession, root: str) -> DataFrame:
    return U.apply_profile_patches(*_t(spark, root, "api_requests", "accounts", "reviews"))


def delete_accounts(spark: SparkSession, root: str) -> DataFrame:
    tables = _t(spark, root, "accounts", "listings", "order_headers", "reviews", "refresh_tokens", "item_views")
    return U.delete_accounts(spark.read.parquet(table_path(root, "account_deletions")), *tables)


def save_items(spark: SparkSession, root: str) -> DataFrame:
    return U.save_items(*_t(spark, root, "api_requests", "accounts", "listings"))


def replay_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return U.replay_subscriptions(*_t(spark, root, "api_requests", "accounts"))


def active_sessions(spark: SparkSession, root: str, as_of=SESSION_AS_OF) -> DataFrame:
    (tokens,) = _t(spark, root, "refresh_tokens")
    return U.active_sessions(tokens, as_of)


def audit_token_reuse(spark: SparkSession, root: str) -> DataFrame:
    tokens, log = _t(spark, root, "refresh_tokens", "api_requests")
    return U.token_reuse(tokens, log)


def retire_sessions(spark: SparkSession, root: str, as_of=SESSION_AS_OF) -> DataFrame:
    tokens, log = _t(spark, root, "refresh_tokens", "api_requests")
    return U.retire_sessions(tokens, log, as_of)
