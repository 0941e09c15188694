"""Distributed positions and ranks equal a direct per-group window on large, skewed, wide rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators.ranking import positions, rank_within, value_band


def _rows(spark, n):
    """Made-up rows: a third share one key, some keys are NULL, extra columns invite column pruning."""
    h = F.xxhash64(F.col("id"))
    return spark.range(0, n, 1, 13).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 97 == 0, None)
        .otherwise(F.concat(F.lit("k"), F.pmod(h, F.lit(40)))).alias("k"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.pmod(h, F.lit(300)).cast("int")).alias("day"),
        (F.pmod(h, F.lit(5000)) / 100).alias("amount"),
        F.format_string("id%08d", "id").alias("id"), F.repeat(F.lit("x"), 50).alias("wide"), h.alias("extra"),
    )


def test_positions_over_many_rows(spark):
    df = _rows(spark, 200_000)
    got = positions(df, ["k"], -F.unix_date("day"), [F.col("id").asc()]).select("id", "position")
    w = Window.partitionBy("k").orderBy(F.col("day").desc(), F.col("id").asc())
    want = df.select("id", F.row_number().over(w).alias("want"))
    joined = got.join(want, "id")
    assert got.count() == joined.count() == 200_000
    assert joined.filter(F.col("position") != F.col("want")).count() == 0


def test_positions_without_keys_by_value(spark):
    df = _rows(spark, 200_000).select("amount", "id")
    got = positions(df, [], value_band(F.col("amount")), [F.col("amount").asc(), F.col("id").asc()])
    w = Window.partitionBy(F.lit(1)).orderBy("amount", "id")
    assert got.withColumn("want", F.row_number().over(w)).filter(F.col("position") != F.col("want")).count() == 0


def test_rank_over_many_rows(spark):
    df = _rows(spark, 200_000).filter(F.col("k").isNotNull()).select("k", "amount", "id")
    got = rank_within(df, ["k"], "amount").select("id", "rank", "group_size")
    w = Window.partitionBy("k")
    want = df.select("id", F.rank().over(w.orderBy("amount")).alias("r"), F.count("*").over(w).alias("n"))
    joined = got.join(want, "id")
    assert joined.count() == df.count()
    assert joined.filter((F.col("rank") != F.col("r")) | (F.col("group_size") != F.col("n"))).count() == 0


def test_rank_with_ties(spark):
    df = spark.createDataFrame([("c", float(v), f"s{i}") for i, v in enumerate([10, 20, 20, 40, 50])],
                               "c string, r double, s string")
    got = sorted((r["s"], r["rank"], r["group_size"]) for r in rank_within(df, ["c"], "r").collect())
    assert got == [("s0", 1, 5), ("s1", 2, 5), ("s2", 2, 5), ("s3", 4, 5), ("s4", 5, 5)]
