"""Change-detection state: the tracked fields of each run's written items.

Layout under a state folder:
    items/<run_id>-<token>/      Parquet rows (run_id, item_id, tracked fields)
    manifests/<run_id>-<token>/  one Parquet row: run_id, version, generated_at,
                                 content_sha256, item_count, items_path, buckets
The manifest is written after the items, so a run that stopped half-way leaves no
manifest and is never read. A state replaces, never merges with, the previous one:
readers take the items of the newest manifest only. Items lie in buckets by item id, sorted,
so the next run's comparison shuffles only its own rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from feedloom.schema import STATE_FIELDS, STATE_VERSION
from feedloom.sources import files

ITEM_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("item_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STATE_FIELDS]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("content_sha256", T.StringType()),
        T.StructField("item_count", T.LongType()),
        T.StructField("items_path", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)


def _bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """Items at `path` as a table that knows its buckets. Spark only takes them from a catalog, so
    the table is named for a moment; dropping the name leaves the files."""
    name = f"feed_state_{uuid.uuid4().hex}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ITEM_SCHEMA)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (item_id) SORTED BY (item_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    items = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return items


def write_state(state: DataFrame, folder: str, run_id: int, digest: str) -> DataFrame:
    """Save state rows (item_id + tracked fields) for `run_id`, manifest last.
    Returns the manifest row."""
    spark = state.sparkSession
    token = f"{run_id}-{uuid.uuid4().hex[:12]}"
    items_path = f"{folder}/items/{token}"
    rows = state.select(F.lit(run_id).cast("long").alias("run_id"), "item_id", *STATE_FIELDS)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"feed_state_{uuid.uuid4().hex}"
    rows.repartition(buckets, "item_id").write.bucketBy(buckets, "item_id").sortBy("item_id").option("path", items_path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    count = spark.read.parquet(items_path).count()
    manifest = spark.createDataFrame(
        [(run_id, STATE_VERSION, dt.datetime.now(dt.timezone.utc), digest, count, items_path, buckets)], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/manifests/{token}")
    return manifest


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/manifests"
    if not files.list_dirs(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/*")


def newest_manifest(spark: SparkSession, folder: str, before: int | None = None):
    """The manifest row of the newest saved state (optionally of a run before
    `before`), or None."""
    manifests = read_manifests(spark, folder)
    if before is not None:
        manifests = manifests.filter(F.col("run_id") < before)
    rows = manifests.orderBy(F.desc("run_id"), F.desc("generated_at")).limit(1).collect()
    return rows[0] if rows else None


def read_state(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """Baseline rows for change detection from a state folder: the newest state (of a
    run before `before`, when given), or nothing when it is missing, of another
    version or lacks its digest."""
    newest = newest_manifest(spark, folder, before)
    usable = newest is not None and newest["items_path"] and newest["version"] == STATE_VERSION and None not in (newest["generated_at"], newest["content_sha256"])
    if not usable:
        return spark.createDataFrame([], ITEM_SCHEMA).drop("run_id")
    # States saved before there were buckets have no number of them.
    path, buckets = newest["items_path"], newest["buckets"]
    items = _bucketed(spark, path, buckets) if buckets else spark.read.schema(ITEM_SCHEMA).parquet(path)
    return items.select("item_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATE_FIELDS]).dropDuplicates(["item_id"])
