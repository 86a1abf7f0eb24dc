"""Run the feed job for each newly completed snapshot, in order, carrying state.

The stream reads the landing *markers*, not the data files: a snapshot is
processed once it has a `complete` marker (repeats count once), and its rows are
then read in batch, including rows that landed after the marker. Each micro-batch
is handled in foreachBatch:

    for each newly complete snapshot S, in snapshot_id order:
        baseline = newest state this job saved for a snapshot before S, else the seed
        publish S (shards, rejects, delta payloads, then state)
        write S's result row (results/snapshot_id=S, replaced on replay)
        record S in the progress folder

Every output is keyed by snapshot id, and the baseline of S never includes S's
own state, so replaying a snapshot after a stop rewrites identical content. The
streaming checkpoint tracks which marker files were seen; the progress folder
tracks which snapshots were committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from feedloom.config import FeedSettings
from feedloom.plans.feed_job import publish_snapshot
from feedloom.sources import files
from feedloom.sources.catalog import read_snapshots
from feedloom.sources.state import newest_manifest, read_state, write_state

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("marked_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("rows", "written", "skipped", "invalid", "duplicate", "products")]
    + [T.StructField("guard_passed", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in
       ("added", "removed", "price_changed", "stock_changed", "title_changed", "delta_variants")]
)


class StopRequested(RuntimeError):
    """Raised to stop the stream on purpose after a number of snapshots."""


def landing_stream(spark: SparkSession, path: str, schema: T.StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over a Parquet folder, or over a single landed file by way of its folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_file(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def committed(spark: SparkSession, out_dir: str) -> set[int]:
    """Snapshots whose results are committed."""
    return {int(p.rsplit("/", 1)[-1]) for p in files.list_files(spark, f"{out_dir}/progress")}


def process_snapshot(spark: SparkSession, snapshots_path: str, settings: FeedSettings, out_dir: str,
                     snapshot_id: int) -> dict:
    """Run the feed job for one snapshot and commit its result row."""
    state_dir = f"{out_dir}/state"
    newest = newest_manifest(spark, state_dir, before=snapshot_id)
    if newest is not None:
        baseline = read_state(spark, state_dir, before=snapshot_id)
    else:
        baseline, newest = read_state(spark, f"{out_dir}/seed"), newest_manifest(spark, f"{out_dir}/seed")
    catalog = read_snapshots(spark, snapshots_path, spread=True).filter(F.col("snapshot_id") == snapshot_id)
    r = publish_snapshot(catalog, settings, f"{out_dir}/feed", state_dir=state_dir, baseline=baseline,
                         baseline_digest=newest["content_sha256"] if newest is not None else None,
                         delta=True, run_id=snapshot_id)
    ch = r.changes or {}
    first = ch.get("first_run", True)
    row = {
        "snapshot_id": snapshot_id, "rows": r.rows, "written": r.written, "skipped": r.skipped,
        "invalid": r.invalid, "duplicate": r.duplicate, "products": r.products, "guard_passed": r.guard_passed,
        **{c: (0 if first else int(ch.get(c, 0))) for c in
           ("added", "removed", "price_changed", "stock_changed", "title_changed")},
        "delta_variants": r.delta_variants,
    }
    result = spark.createDataFrame([tuple(row[f.name] for f in RESULT_SCHEMA.fields)], RESULT_SCHEMA)
    result.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/results/snapshot_id={snapshot_id}")
    files.write_bytes(spark, f"{out_dir}/progress/{snapshot_id}", b"")
    return row


def sync_snapshots(
    spark: SparkSession,
    snapshots_path: str,
    markers_path: str,
    settings: FeedSettings,
    out_dir: str,
    baseline: DataFrame | None = None,
    baseline_run: int | None = None,
    baseline_digest: str | None = None,
    stop_after: int | None = None,
) -> None:
    """Process every completed snapshot not yet committed, then stop (availableNow).
    `baseline` is what the first snapshot is compared with, whatever run it came from; it
    is kept apart from the states that this job saves. `stop_after` stops the
    stream (with StopRequested) after that many snapshots of this start."""
    seed_dir = f"{out_dir}/seed"
    if baseline is not None and newest_manifest(spark, seed_dir) is None:
        write_state(baseline, seed_dir, int(baseline_run or 0), baseline_digest or "")
    done_now = [0]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ready = batch.filter(F.col("status") == "complete").select("snapshot_id").distinct().collect()
        todo = sorted(int(r[0]) for r in ready if r[0] is not None)
        finished = committed(spark, out_dir)
        for snapshot_id in todo:
            if snapshot_id in finished:
                continue
            if stop_after is not None and done_now[0] >= stop_after:
                raise StopRequested(f"stopped after {stop_after} snapshots")
            process_snapshot(spark, snapshots_path, settings, out_dir, snapshot_id)
            done_now[0] += 1

    markers = landing_stream(spark, markers_path, MARKER_SCHEMA)
    query = (
        markers.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def sync_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed result rows, one per processed snapshot."""
    if not files.list_dirs(spark, f"{out_dir}/results"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    df = spark.read.parquet(f"{out_dir}/results")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA.fields])
