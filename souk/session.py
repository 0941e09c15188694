"""Session settings every job relies on, and the shared folder jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Reports and replays are defined in UTC; AQE re-plans joins and splits skewed partitions.
    The package itself is shipped to the executors for the steps that run Python there."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Rows can hold whole texts: a worker gets few at a time.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    ship_code(spark)
    return spark


def ship_code(spark: SparkSession) -> None:
    """Zip this package on the submitting machine; Spark serves the archive to every executor."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    archive = os.path.join(tempfile.mkdtemp(prefix="souk-code-"), "souk.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for path in pkg.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, os.path.join("souk", path.relative_to(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables, as a URI or path.

    Only a local session may go without one: a private folder is created and
    registered for it. On a cluster, executors could not see such a folder, so
    a missing setting is an error there.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="souk-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A path for one intermediate table under the shared folder, never used before."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` to the shared folder and read it back: lineage ends there, later steps
    see one fixed set of rows, and a lost executor costs only the tasks it was running."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
