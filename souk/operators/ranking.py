"""Ordering helpers: positions within groups and the top row of each group.

A window partitioned by the group alone sorts the hottest group in one task.
`positions` works in two levels instead. A `level` column that never decreases
along the order (an issue date, a price band) splits each group; rows are
counted per (group, level), a running sum over those few counts gives each
level its offset, and rows are numbered inside their level. Everything depends
on column values only, so any partitioning and any rerun gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position per group; for groups known to be small (a window per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 1, name: str = "_rank") -> DataFrame:
    """Keep the first k rows per group. Spark plans a row_number filter as a
    WindowGroupLimit, which trims each group to k rows before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if name != "_rank" else out.drop(name)


def positions(df: DataFrame, keys: list[str], level: Column, order: list[Column],
              name: str = "position") -> DataFrame:
    """Exact 1-based positions within each group (all rows when keys is empty).

    Rows are ordered by ascending `level` (NULL first), then by `order`, which
    must break all ties. NULL keys form one group.
    """
    levelled = df.withColumn("_level", F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                                                level.alias("level")))
    counts = levelled.groupBy("_level").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*[F.col(f"_level.k{i}") for i in range(len(keys))])
        .orderBy(F.col("_level.level").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select("_level", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_level").orderBy(*order)
    return (
        levelled.join(offsets, "_level")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_level", "_offset")
    )


def sums_before(df: DataFrame, key: str, level: Column, order: list[str], values: list[str]) -> DataFrame:
    """Add `<value>_before`, the sum of each value over the key's earlier rows.

    Rows are ordered by ascending `level`, then by `order`; each level is summed on its own, so a
    frequent key spreads over tasks. Neither key nor level may be NULL.
    """
    levelled = df.withColumn("_level", level)
    each = levelled.groupBy(key, "_level").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    levels = Window.partitionBy(key).orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)
    offsets = each.select(key, "_level", *[F.coalesce(F.sum(f"_{v}").over(levels), F.lit(0)).alias(f"_{v}_offset") for v in values])
    inside = Window.partitionBy(key, "_level").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = levelled.join(offsets, [key, "_level"]).withColumns(
        {f"{v}_before": F.col(f"_{v}_offset") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    return summed.drop("_level", *[f"_{v}_offset" for v in values])


def value_band(value: Column) -> Column:
    """A level for sorting by a number: bands about 0.1% wide that grow with the value's size."""
    v = value.cast("double")
    return (F.signum(v) * F.floor(F.log1p(F.abs(v)) * 1000)).cast("long")


def rank_within(df: DataFrame, keys: list[str], value: str, name: str = "rank") -> DataFrame:
    """Rank by ascending `value` per group, ties sharing the lowest rank (SQL RANK);
    also adds the group size as `group_size`."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    bands = per_value.groupBy(*keys, value_band(F.col(value)).alias("_band")).agg(F.sum("_rows").alias("_in_band"))
    by_band = Window.partitionBy(*keys).orderBy(F.col("_band").asc_nulls_first())
    bands = bands.select(
        *keys, "_band",
        (F.sum("_in_band").over(by_band.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in_band")).alias("_below"),
        F.sum("_in_band").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    inside = Window.partitionBy(*keys, "_band").orderBy(F.col(value).asc_nulls_first())
    ranks = per_value.withColumn("_band", value_band(F.col(value))).join(bands, [*keys, "_band"]).select(
        *keys, value, "group_size",
        (F.col("_below") + F.sum("_rows").over(inside.rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_rows") + 1).alias(name),
    )
    return df.join(ranks, [*keys, value])
