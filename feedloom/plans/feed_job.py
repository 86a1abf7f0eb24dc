"""The daily feed job as write-audit-publish.

1. Classify the snapshot's rows. Their feed values are staged once (Parquet), and every
   later step reads the columns it needs from that table.
2. Audit: count outcomes and decide the guard before anything is written to the
   feed location. Only one-row aggregates reach the Spark driver.
3. Write all rejects (even for a refused run) and the feed shards into the run's
   own folder, then publish by writing the run's `_PUBLISHED` marker last. A
   refused or failed run writes no marker, so the previous published run stays
   current.
4. With delta enabled, derive stock (and title) patches against the baseline and
   commit the payload table before the new state.
5. Save the new state (items, manifest last) for full runs that passed.

Layout under the output folder:
    runs/<snapshot>/<token>/rejects/, feed/, delta/, _PUBLISHED
"""

from __future__ import annotations

import dataclasses
import datetime
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import FeedSettings, Knobs
from feedloom.operators.changes import (
    FLAGS, batch_delta, content_digest, delta_targets, delta_variant_rows, diff_states, empty_digest, lookup_delta_rows,
    number_products, snapshot_state,
)
from feedloom.operators.classify import classify_rows
from feedloom.operators.quality import OUTCOMES, guard_snapshot, limit_accepted, reject_rows, summarize_run
from feedloom.schema import FEED_COLUMNS, FORMAT_SUFFIX, MAX_BYTES_PER_SHARD, MAX_ROWS_PER_SHARD
from feedloom.sources import files
from feedloom.sources.staging import materialize
from feedloom.sources.state import newest_manifest, read_state, write_state
from feedloom.sources.writers import FILE, RUN, read_feed, write_feed, write_feeds, write_rejects

PUBLISHED_MARKER = "_PUBLISHED"


@dataclasses.dataclass
class RunResult:
    """Counters and decisions of one run of the feed job."""

    batch: object
    rows: int
    written: int
    skipped: int
    invalid: int
    duplicate: int
    products: int
    guard_passed: bool
    verdict: str
    published: bool
    digest: str
    last_seq: int | None
    run_dir: str
    feed_files: list[str]
    delta_dir: str | None
    delta_variants: int
    state_saved: bool
    changes: dict | None


def run_token() -> str:
    """Time-ordered unique name of a run folder."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _run_dir(out_dir: str, batch: object) -> str:
    return f"{out_dir}/runs/{batch}/{run_token()}"


def publish_snapshot(
    catalog: DataFrame,
    settings: FeedSettings,
    out_dir: str,
    state_dir: str | None = None,
    baseline: DataFrame | None = None,
    baseline_digest: str | None = None,
    keys: Sequence[str] = ("snapshot_id",),
    dry_run: bool = False,
    limit: int = 0,
    delta: bool = False,
    run_id: int | None = None,
) -> RunResult:
    """Run the feed job for one batch (a snapshot, bulk file or paged export).

    `catalog` holds the batch's rows. The baseline for change detection is
    `baseline` if given, else the newest state in `state_dir`. A limit implies a
    dry run. State is saved to `state_dir` only for full, passing, non-dry runs."""
    spark = catalog.sparkSession
    k = Knobs(settings)
    dry = dry_run or limit > 0
    classified = classify_rows(catalog, k, keys)
    if limit > 0:
        classified = limit_accepted(classified, limit, keys)

    summary = guard_snapshot(summarize_run(classified, keys), k)
    extra = F.max("seq").alias("last_seq")
    last_seq = classified.agg(extra).collect()[0]["last_seq"]
    srow = summary.collect()
    if len(srow) > 1:
        raise ValueError("publish_snapshot runs one batch at a time")
    written_rows = classified.filter(F.col("outcome") == "written")
    if srow:
        s = srow[0].asDict()
        batch = s[keys[0]]
    else:
        batch = catalog.select(keys[0]).limit(1).collect()
        batch = batch[0][0] if batch else None
        s = {"rows": 0, "written": 0, "skipped": 0, "invalid": 0, "duplicate": 0, "products": 0, "verdict": "no_rows"}
    passed = s["verdict"] == "pass"
    digest_rows = content_digest(written_rows, keys).collect()
    digest = digest_rows[0]["digest"] if digest_rows else spark.range(1).select(empty_digest()).collect()[0][0]

    run_dir = _run_dir(out_dir, batch)
    write_rejects(reject_rows(classified), f"{run_dir}/rejects")

    if baseline is None and state_dir is not None:
        baseline = read_state(spark, state_dir)
        newest = newest_manifest(spark, state_dir)
        baseline_digest = newest["content_sha256"] if newest is not None else None
    unchanged = baseline_digest is not None and baseline_digest == digest
    published = passed and not dry and not (unchanged and settings.skip_upload_when_unchanged)

    feed_files: list[str] = []
    if passed or dry:
        base = f"feed{FORMAT_SUFFIX[settings.output_format]}"
        feed_files = write_feed(written_rows.select(*FEED_COLUMNS), f"{run_dir}/feed", settings.output_format,
                                settings.shard_count, base)
    if published:
        files.write_bytes(spark, f"{run_dir}/{PUBLISHED_MARKER}", json.dumps(
            {"batch": str(batch), "digest": digest, "files": feed_files}).encode())

    new_state = snapshot_state(written_rows, keys)
    changes = None
    delta_dir = None
    delta_variants = 0
    if baseline is not None and not dry:
        diff = diff_states(baseline, new_state.drop(*keys))
        counts = diff.agg(*[F.count_if(F.col(f)).alias(f) for f in FLAGS]).collect()[0]
        first_run = baseline.limit(1).count() == 0
        changes = {**counts.asDict(), "first_run": first_run}
        if delta and passed and not first_run:
            flagged = diff.withColumn("first_run", F.lit(False))
            targets = delta_targets(flagged, settings.delta_include_title)
            rows = materialize(lookup_delta_rows(targets, new_state.drop(*keys), keys=()), "delta-rows")
            numbers, titles = number_products(rows, ()), settings.delta_include_title
            delta_dir = f"{run_dir}/delta"
            batch_delta(rows, numbers, titles, ()).write.mode("errorifexists").parquet(f"{delta_dir}/payloads")
            delta_variant_rows(rows, numbers, titles, ()).write.mode("errorifexists").parquet(f"{delta_dir}/variants")
            delta_variants = spark.read.parquet(f"{delta_dir}/variants").count()

    state_saved = False
    if state_dir is not None and passed and not dry:
        write_state(new_state.drop(*keys), state_dir, int(run_id if run_id is not None else batch), digest)
        state_saved = True

    return RunResult(
        batch=batch, rows=s["rows"], written=s["written"], skipped=s["skipped"], invalid=s["invalid"],
        duplicate=s["duplicate"], products=s["products"], guard_passed=passed, verdict=s["verdict"],
        published=published, digest=digest, last_seq=last_seq, run_dir=run_dir, feed_files=feed_files,
        delta_dir=delta_dir, delta_variants=delta_variants, state_saved=state_saved, changes=changes,
    )


def _write_marker(spark: SparkSession, run_dir: str, batch: object, paths: list[str]) -> None:
    files.write_bytes(spark, f"{run_dir}/{PUBLISHED_MARKER}", json.dumps({"batch": str(batch), "files": paths}).encode())


def publish_batches(catalog: DataFrame, settings: FeedSettings, out_dir: str, key: str, again: bool = True) -> DataFrame:
    """Run the feed job on every batch of a catalog, such as its snapshots or export files.

    The number of Spark jobs doesn't grow with the number of batches: all are classified,
    counted and guarded together, all rejects are written at once (a folder for each batch),
    and so are the feeds of the batches that the guard lets pass. One row of counters per batch.
    Unless `again`, a batch that has a published feed is counted, but not written anew."""
    k, spark = Knobs(settings), catalog.sparkSession
    classified = classify_rows(catalog, k, (key,))
    summary = guard_snapshot(summarize_run(classified, (key,)), k).withColumn("guard_passed", F.col("verdict") == "pass")
    counters = materialize(summary.select(key, "rows", *OUTCOMES, "products", "guard_passed", F.xxhash64(key).alias(RUN)), "counters")
    write_rejects(reject_rows(classified), f"{out_dir}/rejects/{run_token()}", key)
    passed = counters.filter("guard_passed").select(key, RUN)
    runs = {run: (batch, _run_dir(out_dir, batch)) for batch, run in passed.toLocalIterator()
            if again or current_published(spark, out_dir, batch) is None}
    feed = classified.filter(F.col("outcome") == "written").withColumn(RUN, F.xxhash64(key)).filter(F.col(RUN).isin(list(runs)))
    folders = {run: f"{run_dir}/feed" for run, (_, run_dir) in runs.items()}
    for run, paths in write_feeds(feed, folders, settings.output_format, settings.shard_count).items():
        batch, run_dir = runs[run]
        _write_marker(spark, run_dir, batch, paths)
    return counters.drop(RUN)


def publish_united(sources: dict[str, DataFrame], settings: FeedSettings, out_dir: str, order: Sequence[str]) -> DataFrame:
    """Publish catalog slices from several sources as one feed, so that none is delisted.

    An item id that is valid in an earlier source makes later ones duplicates; `order` names the
    columns that order rows within their source. The guard judges the united catalog, and a
    refused feed replaces nothing. Rejects are always written. One row of counters per source,
    also for an empty one."""
    k, spark = Knobs(settings), next(iter(sources.values())).sparkSession
    slices = [df.withColumns({"source": F.lit(name), "source_no": F.lit(i)}) for i, (name, df) in enumerate(sources.items())]
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), slices).withColumn("feed", F.lit("united"))
    classified = classify_rows(united, k, ("feed",), order=("source_no", *order), carry=("source",))
    verdict = guard_snapshot(summarize_run(classified, ("feed",)), k).first()
    passed = verdict is not None and verdict["verdict"] == "pass"
    run_dir = _run_dir(out_dir, "united")
    write_rejects(reject_rows(classified), f"{run_dir}/rejects")
    if passed:
        feed = classified.filter(F.col("outcome") == "written")
        _write_marker(spark, run_dir, "united", write_feed(feed, f"{run_dir}/feed", settings.output_format, settings.shard_count))
    every = spark.createDataFrame([(name,) for name in sources], "source string")
    counts = every.join(summarize_run(classified, ("source",)).drop("profile"), "source", "left").fillna(0)
    return counts.withColumn("guard_passed", F.lit(passed))


def feed_sizes(catalog: DataFrame, profiles: Sequence[FeedSettings], out_dir: str) -> DataFrame:
    """Write every snapshot's feed under every profile, and measure the files as they lie there.

    One row per shard file, also for empty shards: rows, bytes, and whether it exceeds what is
    suggested for one file."""
    spark = catalog.sparkSession
    ids = [r[0] for r in catalog.select("snapshot_id").distinct().collect()]
    classified = classify_rows(catalog, Knobs(profiles))
    written = classified.filter(F.col("outcome") == "written").select("profile", "snapshot_id", *FEED_COLUMNS)
    found, rows = [], []
    for s in profiles:
        folders = {i: f"{_run_dir(out_dir, i)}/feed" for i in ids}
        feed = written.filter(F.col("profile") == s.profile).withColumn(RUN, F.col("snapshot_id"))
        paths = write_feeds(feed, folders, s.output_format, s.shard_count)
        for i, folder in folders.items():
            size = files.sizes(spark, folder)
            names = [p.rsplit("/", 1)[-1] for p in paths[i]]
            found += [(i, s.profile, shard, name, size[name], f"{folder}/{name}") for shard, name in enumerate(names)]
        if ids:
            back = read_feed(spark, [p for some in paths.values() for p in some], s.output_format, (FILE,))
            rows.append(back.groupBy(FILE).agg(F.count(F.lit(1)).alias("rows")))
    schema = "snapshot_id long, profile string, shard int, file_name string, bytes long, path string"
    sizes = spark.createDataFrame(found, schema).withColumn(FILE, F.regexp_replace("path", "^.*/runs/", ""))
    counts = reduce(DataFrame.unionByName, rows).withColumn(FILE, F.regexp_replace(FILE, "^.*/runs/", "")) if rows else sizes.select(FILE, F.lit(0).alias("rows"))
    joined = sizes.join(counts, FILE, "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    too_large = (F.col("rows") > MAX_ROWS_PER_SHARD) | (F.col("bytes") > MAX_BYTES_PER_SHARD)
    return joined.select("snapshot_id", "profile", "shard", "file_name", "rows", "bytes", too_large.alias("too_large"))


def current_published(spark: SparkSession, out_dir: str, batch: object) -> str | None:
    """The newest published run folder of a batch, or None."""
    runs = files.list_dirs(spark, f"{out_dir}/runs/{batch}")
    live = [r for r in runs if files.exists(spark, f"{r}/{PUBLISHED_MARKER}")]
    if not live:
        return None
    return f"{out_dir}/runs/{batch}/{live[-1].rsplit('/', 1)[-1]}"
