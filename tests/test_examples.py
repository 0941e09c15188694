"""Worked examples of the published formulas, on small rows built here."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from souk.functions.numeric import round_half_away
from souk.operators import analytics as A


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_month_over_month(spark):
    df = spark.createDataFrame([("s", 250.0, 200.0), ("t", 10.0, 0.0)],
                               "seller_id string, revenue_this_month double, revenue_last_month double")
    got = {r["seller_id"]: r["month_over_month"] for r in A.month_over_month(df).collect()}
    assert got == {"s": 25.0, "t": None}


def test_rounding_half_away(spark):
    assert one(spark, round_half_away(F.lit(2.5), 0)) == 3.0
    assert one(spark, round_half_away(F.lit(-2.5), 0)) == -3.0
    assert one(spark, round_half_away(F.lit(0.125), 2)) == 0.13


def test_inventory_turnover(spark):
    rows = [("i1", "s", 0, datetime(2024, 1, 1), datetime(2024, 1, 3)),
            ("i2", "s", 0, datetime(2024, 1, 1), datetime(2024, 1, 4, 4, 48)),
            ("i3", "s", 3, datetime(2024, 1, 1), datetime(2024, 3, 1)),
            ("i4", "u", 0, datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "item_id string, seller_id string, quantity_available int, "
                                     "created_at timestamp, last_updated timestamp")
    got = {r["seller_id"]: r["inventory_turnover_days"] for r in A.inventory_turnover(df).collect()}
    assert got == {"s": 3, "u": 0}


def test_revenue_forecast(spark):
    months = spark.createDataFrame(
        [("up", "2024-04-01", 100.0), ("up", "2024-05-01", 200.0), ("down", "2024-04-01", 200.0),
         ("down", "2024-05-01", 100.0), ("one", "2024-05-01", 100.0)],
        "seller_id string, m string, revenue double",
    ).withColumn("month_start", F.to_date("m"))
    sellers = spark.createDataFrame([("up",), ("down",), ("one",), ("none",)], "seller_id string")
    got = {r["seller_id"]: r["forecast_next_quarter"] for r in A.revenue_forecast(sellers, months).collect()}
    assert got == {"up": 1200.0, "down": 0.0, "one": 100.0, "none": 0.0}


def test_percent_rank_labels(spark):
    rows = [(f"s{i}", "c", "o", 1, float(r)) for i, r in enumerate([10, 20, 20, 40, 50])]
    df = spark.createDataFrame(rows, "item_seller_id string, category_id string, order_id string, "
                                     "quantity int, r double")
    facts = df.select("item_seller_id", "category_id", F.col("r").cast("decimal(38,6)").alias("revenue"),
                      F.lit(datetime(2024, 12, 1)).cast("timestamp").alias("created_at"))
    got = {r["seller_id"]: r["pct_rank"] for r in A.category_revenue_rank(facts, "2024-12-20 12:00:00").collect()}
    assert got == {"s0": 0.0, "s1": 0.25, "s2": 0.25, "s3": 0.75, "s4": 1.0}
    labels = [one(spark, A.position_label(F.lit(p))) for p in (0.25, 0.75, 1.0)]
    assert labels == ["emerging", "strong", "leading"]
