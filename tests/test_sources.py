"""Typed reads: a missing column or an unconvertible type is an error, never a NULL;
snapshots and per-route request tables are written whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from souk.sources.tables import SchemaMismatch, read_table
from support import data_root


def test_missing_column_is_an_error(spark, tmp_path):
    root = data_root("sf0.01")
    spark.read.parquet(os.path.join(root, "tags.parquet")).drop("tag_name").write.parquet(
        str(tmp_path / "tags.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "tags")


def test_wrong_type_is_an_error(spark, tmp_path):
    root = data_root("sf0.01")
    spark.read.parquet(os.path.join(root, "vouchers.parquet")).withColumn(
        "usage_limit", F.col("usage_limit").cast("string")).write.parquet(str(tmp_path / "vouchers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "vouchers")
