"""Run the feed job for each paged export once all its pages have landed.

Pages are read as a stream, and may land in any order and more than once. Each micro-batch
only tells which exports have new pages; all landed pages of these are then looked at:

    the last page is the first one that announces no next page
    the export is complete once every page from 1 to the last has landed
    complete exports that have no result yet are published, and their counters saved

An incomplete export publishes nothing, so a half-fetched catalog never delists products. After
a stop, an export whose feed was published but whose counters were not saved is counted again,
not published again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import FeedSettings
from feedloom.plans.feed_job import publish_batches, run_token
from feedloom.sources import files
from feedloom.sources.exports import read_paged_export
from feedloom.streaming.snapshot_sync import StopRequested, landing_stream

PAGE_ROWS = "export_id string, page_no long, fetched_at timestamp, body string"
COUNTERS = "export_id string, rows long, written long, skipped long, invalid long, duplicate long, products long, guard_passed boolean"
HEAD = "data struct<productVariants: struct<pageInfo: struct<hasNextPage: boolean>>>"


def export_progress(pages: DataFrame) -> DataFrame:
    """Per export: its last page (null if it hasn't landed), distinct pages landed up to there,
    pages missing, and whether it is complete."""
    more = F.from_json("body", HEAD, {"mode": "FAILFAST"})["data"]["productVariants"]["pageInfo"]["hasNextPage"]
    seen = pages.select("export_id", "page_no", more.alias("more")).dropDuplicates(["export_id", "page_no"])
    lasts = seen.groupBy("export_id").agg(F.min(F.when(~F.col("more"), F.col("page_no"))).alias("last_page"))
    used = seen.join(lasts, "export_id").where("last_page IS NULL OR page_no <= last_page")
    counts = used.groupBy("export_id", "last_page").agg(F.count(F.lit(1)).alias("pages"), F.max("page_no").alias("highest"))
    missing = F.coalesce("last_page", "highest") - F.col("pages")
    return counts.select("export_id", "last_page", "pages", missing.alias("missing_pages"), (F.col("last_page").isNotNull() & (missing == 0)).alias("complete"))


def saved_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row of counters per export that was dealt with."""
    folder = f"{out_dir}/results"
    return spark.read.schema(COUNTERS).parquet(f"{folder}/*") if files.list_dirs(spark, folder) else spark.createDataFrame([], COUNTERS)


def publish_complete(pages: DataFrame, settings: FeedSettings, out_dir: str) -> None:
    """Publish all complete exports among `pages` that have no counters yet."""
    spark = pages.sparkSession
    ready = export_progress(pages).where("complete").join(saved_counters(spark, out_dir), "export_id", "left_anti")
    ready = spark.createDataFrame(ready.select("export_id", "last_page").collect(), "export_id string, last_page long")
    if ready.isEmpty():
        return
    whole = pages.join(F.broadcast(ready), "export_id").where("page_no <= last_page").drop("last_page")
    counters = publish_batches(read_paged_export(whole), settings, f"{out_dir}/feed", "export_id", again=False)
    # An export of empty pages has no rows, and still counts as dealt with.
    every = ready.select("export_id").join(counters, "export_id", "left").fillna(0).fillna(False)
    every.select(*[c.split()[0] for c in COUNTERS.split(", ")]).write.parquet(f"{out_dir}/results/{run_token()}")


def sync_exports(spark: SparkSession, pages_path: str, settings: FeedSettings, out_dir: str,
                 files_per_batch: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Deal with all pages that have landed, then stop. Returns one row per export: its progress,
    and the counters of complete ones. `stop_after` stops the stream (with StopRequested) after
    that many micro-batches."""
    done = [0]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if stop_after is not None and done[0] >= stop_after:
            raise StopRequested(f"stopped after {stop_after} batches")
        landed = spark.read.schema(PAGE_ROWS).parquet(pages_path)
        publish_complete(landed.join(batch.select("export_id").distinct(), "export_id", "left_semi"), settings, out_dir)
        done[0] += 1

    stream = landing_stream(spark, pages_path, PAGE_ROWS, files_per_batch)
    stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    progress = export_progress(spark.read.schema(PAGE_ROWS).parquet(pages_path)).drop("last_page")
    return progress.join(saved_counters(spark, out_dir), "export_id", "left")
