"""Named queries running the snapshot stream over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.operators.changes import baseline_state
from feedloom.plans.landed import Landed
from feedloom.sources.staging import scratch_path
from feedloom.streaming.paged_sync import sync_exports
from feedloom.streaming.snapshot_sync import StopRequested, sync_results, sync_snapshots


def _start(spark: SparkSession, folder: str, out_dir: str, stop_after: int | None = None) -> None:
    t = Landed(spark, folder)
    manifests = t.table("state_manifests")
    newest = manifests.orderBy(F.desc("run_id")).limit(1).collect()
    sync_snapshots(
        spark, t.path("variant_snapshots"), t.path("snapshot_markers"), t.settings("default")[0], out_dir,
        baseline=baseline_state(t.table("feed_state"), manifests),
        baseline_run=newest[0]["run_id"] if newest else 0,
        baseline_digest=newest[0]["content_sha256"] if newest else None,
        stop_after=stop_after,
    )


def sync_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream over completion markers; one result row per processed snapshot."""
    out = scratch_path(spark, "sync")
    _start(spark, folder, out)
    return sync_results(spark, out)


def resume_snapshot_sync(spark: SparkSession, folder: str, stop_after: int = 1) -> DataFrame:
    """The same stream stopped after `stop_after` snapshots and restarted from its
    own progress; the result equals an uninterrupted run."""
    out = scratch_path(spark, "resume")
    try:
        _start(spark, folder, out, stop_after=stop_after)
    except Exception as exc:
        if not isinstance(exc, StopRequested) and "StopRequested" not in str(exc):
            raise
    _start(spark, folder, out)
    return sync_results(spark, out)


def sync_paged_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream over landed API pages; each export is published once it is complete."""
    t = Landed(spark, folder)
    return sync_exports(spark, t.path("page_responses"), t.settings("default")[0], scratch_path(spark, "paged-sync"))
