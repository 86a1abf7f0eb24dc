"""Named queries that write: feed sinks, rejects, state, and whole feed jobs.

Every run writes into its own new folder under the session's workspace
(spark.checkpoint.dir) and returns what it wrote, read back, or its counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from feedloom.operators.changes import baseline_state, content_digest, snapshot_state
from feedloom.operators.classify import classify_rows
from feedloom.operators.quality import guard_snapshot, reject_rows, summarize_run
from feedloom.plans.feed_job import RunResult, feed_sizes, publish_batches, publish_snapshot, publish_united
from feedloom.plans.landed import Landed
from feedloom.plans.shard_updates import publish_snapshots
from feedloom.schema import FEED_COLUMNS, FORMAT_SUFFIX
from feedloom.sources.exports import read_bulk_export, read_paged_export
from feedloom.sources.catalog import file_row_id
from feedloom.sources.staging import scratch_path
from feedloom.sources.state import ITEM_SCHEMA, write_state
from feedloom.sources.writers import read_feed, write_feed, write_rejects

DEFAULT_SNAPSHOT = 20261201

COUNTS = ("rows", "written", "skipped", "invalid", "duplicate", "products")


def _written_of(t: Landed, profile: str, snapshot: int) -> DataFrame:
    c = classify_rows(t.snapshot(snapshot), t.knobs(profile))
    return c.filter(F.col("outcome") == "written")


def _write_and_read(spark: SparkSession, folder: str, profile: str, snapshot: int) -> DataFrame:
    t = Landed(spark, folder)
    s = t.settings(profile)[0]
    out = scratch_path(spark, f"feed-{profile}")
    paths = write_feed(_written_of(t, profile, snapshot), out, s.output_format, s.shard_count,
                       f"feed{FORMAT_SUFFIX[s.output_format]}")
    return read_feed(spark, paths, s.output_format).select(*FEED_COLUMNS)


def write_feed_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot 20261201 written as gzip JSON lines (default profile), read back."""
    return _write_and_read(spark, folder, "default", DEFAULT_SNAPSHOT)


def write_feed_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot 20261201 written as gzip CSV in 3 shards (checkout_eu profile), read back."""
    return _write_and_read(spark, folder, "checkout_eu", DEFAULT_SNAPSHOT)


def write_feed_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot 20261201 written as 64 Parquet shards (preorder profile), read back."""
    return _write_and_read(spark, folder, "preorder", DEFAULT_SNAPSHOT)


def write_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every reject of snapshot 20261201, also written as the rejects CSV."""
    t = Landed(spark, folder)
    c = classify_rows(t.snapshot(DEFAULT_SNAPSHOT), t.knobs("default"))
    rejects = reject_rows(c)
    write_rejects(rejects, scratch_path(spark, "rejects"))
    return rejects.select("seq", "item_id", "title", "reason", "reason_code")


def save_feed_state(spark: SparkSession, folder: str) -> DataFrame:
    """State of snapshot 20261201 saved as the next baseline, read back. A snapshot that the
    guard refuses saves nothing and gives no rows."""
    t = Landed(spark, folder)
    k = t.knobs("default")
    rows = t.snapshot(DEFAULT_SNAPSHOT)
    classified = classify_rows(rows, k)
    guarded = guard_snapshot(summarize_run(classified), k).first()
    if guarded is None or guarded["verdict"] != "pass":
        return spark.createDataFrame([], ITEM_SCHEMA)
    written = classified.filter(F.col("outcome") == "written")
    state = snapshot_state(written).drop("snapshot_id")
    digest_rows = content_digest(written).collect()
    digest = digest_rows[0]["digest"] if digest_rows else ""
    state_dir = scratch_path(spark, "state")
    manifest = write_state(state, state_dir, DEFAULT_SNAPSHOT, digest).collect()[0]
    return spark.read.schema(ITEM_SCHEMA).parquet(manifest["items_path"])


RESULT_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
    + [T.StructField("guard_passed", T.BooleanType()), T.StructField("published", T.BooleanType()),
       T.StructField("digest", T.StringType()), T.StructField("last_seq", T.LongType())]
)


def _result_frame(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    rows = [
        (int(r.batch) if r.batch is not None else None, *[int(getattr(r, c)) for c in COUNTS], r.guard_passed,
         r.published, r.digest, r.last_seq)
        for r in results
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _require_complete(t: Landed, snapshot: int) -> None:
    done = t.table("snapshot_markers").filter((F.col("snapshot_id") == snapshot) & (F.col("status") == "complete"))
    if done.limit(1).count() == 0:
        raise ValueError(f"snapshot {snapshot} has no complete marker; refusing to publish it")


def _baseline(t: Landed):
    manifests = t.table("state_manifests")
    newest = manifests.orderBy(F.desc("run_id")).limit(1).collect()
    digest = newest[0]["content_sha256"] if newest else None
    return baseline_state(t.table("feed_state"), manifests), digest


def _run(spark: SparkSession, folder: str, snapshot: int, profile: str, **kw) -> RunResult:
    t = Landed(spark, folder)
    baseline, digest = _baseline(t)
    catalog = t.snapshot(snapshot)
    out = scratch_path(spark, "feed-job")
    return publish_snapshot(catalog, t.settings(profile)[0], out, state_dir=f"{out}/state", baseline=baseline,
                            baseline_digest=digest, run_id=snapshot, **kw)


def publish_feed_snapshot(spark: SparkSession, folder: str, snapshot: int = DEFAULT_SNAPSHOT,
                          profile: str = "default") -> DataFrame:
    """The whole daily job for one complete snapshot; one row of counters."""
    _require_complete(Landed(spark, folder), snapshot)
    r = _run(spark, folder, snapshot, profile)
    return _result_frame(spark, [r]).drop("last_seq")


def dry_run_feed(spark: SparkSession, folder: str, snapshot: int = DEFAULT_SNAPSHOT, profile: str = "default") -> DataFrame:
    """Feed and rejects written locally for one snapshot; nothing published or saved."""
    r = _run(spark, folder, snapshot, profile, dry_run=True)
    return _result_frame(spark, [r]).select("snapshot_id", *COUNTS, "guard_passed")


def limited_dry_run(spark: SparkSession, folder: str, snapshot: int = DEFAULT_SNAPSHOT, n: int = 1000) -> DataFrame:
    """Dry run stopping after the n-th written row; counters cover rows up to it."""
    r = _run(spark, folder, snapshot, "default", limit=n)
    return _result_frame(spark, [r]).select("snapshot_id", *COUNTS, "last_seq")


def publish_with_delta(spark: SparkSession, folder: str, snapshot: int = DEFAULT_SNAPSHOT) -> DataFrame:
    """Publish one snapshot, then its stock (and optional title) patch rows."""
    _require_complete(Landed(spark, folder), snapshot)
    r = _run(spark, folder, snapshot, "default", delta=True)
    cols = ["batch_no", "group_id", "item_id", "available", "status", "title"]
    if r.delta_dir is None:
        schema = "batch_no int, group_id string, item_id string, available boolean, status string, title string"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{r.delta_dir}/variants").select(*cols)


def _export_runs(spark: SparkSession, folder: str, catalog: DataFrame, key: str) -> DataFrame:
    settings = Landed(spark, folder).settings("default")[0]
    runs = publish_batches(catalog, settings, scratch_path(spark, f"{key}-job"), key)
    return runs.select(key, *COUNTS, "guard_passed")


def publish_from_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """The feed job on each landed bulk export file (drafts count as skipped)."""
    catalog = read_bulk_export(Landed(spark, folder).bulk_lines())
    return _export_runs(spark, folder, catalog, "file_name")


def publish_from_paged_export(spark: SparkSession, folder: str) -> DataFrame:
    """The feed job on each landed paged export, nodes in page order."""
    t = Landed(spark, folder)
    pages = t.table("page_responses")
    catalog = read_paged_export(pages.withColumn("_rid", file_row_id()))
    return _export_runs(spark, folder, catalog, "export_id")


def publish_full_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One feed of the newest complete snapshot, the bulk export files and the paged exports."""
    t = Landed(spark, folder)
    newest = t.table("snapshot_markers").filter(F.col("status") == "complete").agg(F.max("snapshot_id")).first()[0]
    if newest is None:
        raise ValueError("no snapshot has a complete marker; refusing to publish the catalog")
    sources = {
        "snapshot": t.snapshots().filter(F.col("snapshot_id") == newest).drop("snapshot_id", "landed_at").withColumn("part", F.lit("")),
        "bulk": read_bulk_export(t.bulk_lines()).withColumnRenamed("file_name", "part"),
        "paged": read_paged_export(t.table("page_responses").withColumn("_rid", file_row_id())).withColumnRenamed("export_id", "part"),
    }
    runs = publish_united(sources, t.settings("default")[0], scratch_path(spark, "full-catalog"), ("part", "seq"))
    return runs.select("source", *COUNTS, "guard_passed")


def feed_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes of every feed file that each snapshot and settings profile writes."""
    t = Landed(spark, folder)
    return feed_sizes(t.snapshots(), t.settings(), scratch_path(spark, "feed-sizes"))


def publish_changed_shards(spark: SparkSession, folder: str, shard_count: int = 64) -> DataFrame:
    """Publish each snapshot in turn, writing only the shard files whose content changed."""
    t = Landed(spark, folder)
    settings = t.settings("default")[0].replace(shard_count=shard_count)
    return publish_snapshots(t.snapshots(), settings, scratch_path(spark, "changed-shards"))
