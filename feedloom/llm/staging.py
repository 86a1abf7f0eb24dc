"""Intermediate tables of the corpus jobs, in the session's shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.staging import materialize, scratch_path

__all__ = ["documents", "in_small_batches", "lists", "materialize", "scratch_path", "sheltered", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have this session pass rows to Python in batches of 1,000 at most.

    Texts run to many kilobytes, and a task holds several batches in and out of the JVM at
    once; at Spark's default of 10,000 rows they'd take hundreds of megabytes."""
    conf, size = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(size, "10000")) <= 1000:
        conf.set(size, "1000")
    return docs


def sheltered(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job that returns its documents' columns use any column names of its own.

    Columns that it doesn't read have other names while it runs, so none can clash."""

    @wraps(job)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = {c: f"_carried_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "n_chars")}
        found = job(docs.withColumnsRenamed(names), *args, **options)
        return found.withColumnsRenamed({new: old for old, new in names.items()})

    return run


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
