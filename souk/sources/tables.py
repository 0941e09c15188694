"""Typed reads and writes of the marketplace tables.

Every read uses the declared schema. Before reading, the file's own schema (a
footer read, no data scan) is compared with the declaration: a missing column
or a type that cannot be widened safely is an error rather than a silent NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.sources.schemas import MARKETPLACE_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return (found.precision - found.scale) <= (declared.precision - declared.scale) and (
            found.scale <= declared.scale
        )
    if isinstance(declared, T.LongType) and isinstance(found, (T.IntegerType, T.ShortType)):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(found, T.ShortType):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, declared.elementType)
    return False


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with a convertible type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _compatible(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or MARKETPLACE_TABLES)}


def write_table(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table as Parquet under target/name; returns the path written."""
    path = os.path.join(target, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines, keeping explicit nulls and nested arrays."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path
