"""Publish several tables at once: readers see all of the old ones or all of the new ones.

Every publication writes its tables to a folder of its own. A small file then lists where each table
lies, those of earlier publications included; it gets its name, the next number, in one step. Readers
follow the highest number. A run that stops earlier leaves a folder that nothing points to, and of two
runs that publish at the same time, one fails instead of hiding the other's tables.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTS = "_published"


def _files(spark: SparkSession, folder: str):
    """Hadoop's file system of a folder: it reaches every store that Spark writes to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), spark._jvm.org.apache.hadoop.fs.Path


def _newest(spark: SparkSession, folder: str) -> int:
    fs, path = _files(spark, folder)
    lists = path(f"{folder}/{LISTS}")
    names = [f.getPath().getName() for f in fs.listStatus(lists)] if fs.exists(lists) else []
    return max((int(n) for n in names if n.isdigit()), default=0)


def published_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where each table of the newest publication lies; empty before the first."""
    newest = _newest(spark, folder)
    if not newest:
        return {}
    return json.loads("".join(r["value"] for r in spark.read.text(f"{folder}/{LISTS}/{newest}").collect()))


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write `tables` and make them visible together; returns where every published table lies now."""
    newest = _newest(spark, folder)
    now = published_tables(spark, folder)
    home = f"{folder}/tables-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{home}/{name}")
        now[name] = f"{home}/{name}"
    fs, path = _files(spark, folder)
    draft, final = path(f"{home}/list"), path(f"{folder}/{LISTS}/{newest + 1}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(now), "utf-8"))
    out.close()
    fs.mkdirs(final.getParent())
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"other tables were published to {folder} meanwhile")
    return now
