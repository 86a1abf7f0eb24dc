"""Publishing a feed by its changed shard files.

The digest of every published row is kept beside the feed. A new feed is compared with the
last published one by these digests, only the shards that differ are written, and the files of
the others are carried over as they are.

Layout under the output folder, one folder per publish:
    feed/        the shard files
    rows/        (item_id, shard, digest) of every row
    _PUBLISHED   written last; a folder without it is never read"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import FeedSettings, Knobs
from feedloom.operators.changes import row_digest
from feedloom.operators.classify import classify_rows
from feedloom.operators.quality import guard_snapshot, summarize_run
from feedloom.operators.shards import shard_files, shard_of
from feedloom.plans.feed_job import PUBLISHED_MARKER, run_token
from feedloom.schema import FORMAT_SUFFIX
from feedloom.sources import files
from feedloom.sources.writers import MOVES, RUN, write_feeds

ROWS = "item_id string, shard int, digest string"
REPORT = "snapshot_id long, shard int, file_name string, rows long, changed_items long, rewritten boolean"


def last_published(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest complete publish."""
    done = [d for d in files.list_dirs(spark, out_dir) if files.exists(spark, f"{d}/{PUBLISHED_MARKER}")]
    return max(done, default=None)


def publish_changes(feed: DataFrame, out_dir: str, fmt: str, shard_count: int) -> list[tuple]:
    """Make `feed` the published feed. Per shard: number, file name, rows, changed items (in one
    feed only, or with another value) and whether its file was written anew."""
    spark, names = feed.sparkSession, shard_files(f"feed{FORMAT_SUFFIX[fmt]}", shard_count)
    previous, folder = last_published(spark, out_dir), f"{out_dir}/{run_token()}"
    placed = feed.withColumn("shard", shard_of(F.col("item_id"), shard_count))
    placed.select("item_id", "shard", row_digest(feed).alias("digest")).write.parquet(f"{folder}/rows")
    new = spark.read.schema(ROWS).parquet(f"{folder}/rows")
    old = spark.read.schema(ROWS).parquet(f"{previous}/rows") if previous else new.limit(0)
    both = old.withColumnRenamed("digest", "before").join(new, ["item_id", "shard"], "full_outer")
    counts = both.groupBy("shard").agg(F.count("digest").alias("rows"), F.count_if(~F.col("digest").eqNullSafe(F.col("before"))).alias("changed"))
    found = {r["shard"]: (r["rows"], r["changed"]) for r in counts.collect()}
    report = [(shard, name, *found.get(shard, (0, 0))) for shard, name in enumerate(names)]
    report = [(*r, r[3] > 0 or previous is None) for r in report]
    stale = {r[0] for r in report if r[4]}
    if stale:
        rows = placed.filter(F.col("shard").isin(sorted(stale))).withColumn(RUN, F.lit(0).cast("long"))
        write_feeds(rows, {0: f"{folder}/feed"}, fmt, shard_count, shards={0: stale})
    with ThreadPoolExecutor(MOVES) as pool:
        list(pool.map(lambda name: files.copy(spark, f"{previous}/feed/{name}", f"{folder}/feed/{name}"), [n for i, n in enumerate(names) if i not in stale]))
    files.write_bytes(spark, f"{folder}/{PUBLISHED_MARKER}", json.dumps({"files": names}).encode())
    return report


def publish_snapshots(catalog: DataFrame, settings: FeedSettings, out_dir: str) -> DataFrame:
    """Publish every snapshot that passes the guard, in order, each by its changed shards. One
    row per published snapshot and shard; a refused snapshot leaves the published feed as it is."""
    k, spark = Knobs(settings), catalog.sparkSession
    classified = classify_rows(catalog, k)
    passed = guard_snapshot(summarize_run(classified), k).filter("verdict = 'pass'").select("snapshot_id").orderBy("snapshot_id")
    report = []
    for (snapshot,) in passed.collect():
        feed = classified.filter((F.col("snapshot_id") == snapshot) & (F.col("outcome") == "written"))
        report += [(snapshot, *r) for r in publish_changes(feed, out_dir, settings.output_format, settings.shard_count)]
    return spark.createDataFrame(report, REPORT)
