"""Scratch space for staged tables.

Staged tables live under the shared folder the cluster names in
`spark.checkpoint.dir` (or the SparkContext checkpoint directory). Writing a
CPU-heavy intermediate once as Parquet cuts its lineage, so a lost executor does
not force the mapping to be recomputed, and lets several consumers read it
without recomputing it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources import files

# Folders that `materialize` has written in this process.
_staged: list[str] = []


def workspace(spark: SparkSession) -> str:
    """The shared scratch folder of this session. In local mode, when no folder is
    configured, a fresh temporary one is created and registered; on a cluster a
    configured folder is required."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")
    folder = tempfile.mkdtemp(prefix="feedloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the workspace."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Writes in this block delete their shuffle files when they end. Otherwise these files stay
    on the executors' disks until the driver happens to collect garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet under the workspace and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    _staged.append(path)
    with shuffles_freed(spark):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def drop_staged(spark: SparkSession) -> int:
    """Delete every table that this process has staged, and return their number. Call it once the
    results of earlier jobs are written or collected: they may still read staged tables."""
    count = len(_staged)
    while _staged:
        files.remove_own(spark, _staged.pop())
    return count
