"""Named queries over a data folder: run counters, guard, reasons, shards, change
detection, delta and history. Each takes (spark, data_folder)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.operators import changes as C
from feedloom.operators import quality as Q
from feedloom.operators.arrivals import late_arrivals as late_arrivals_op
from feedloom.operators.classify import ITEM, classify_rows
from feedloom.operators.mapping import map_catalog
from feedloom.operators.settings_check import check_feed_settings as check_settings_op
from feedloom.operators.shards import assign_shards as assign_shards_op, shard_stats as shard_stats_op
from feedloom.plans.landed import Landed
from feedloom.schema import FEED_COLUMNS, STATE_FIELDS
from feedloom.sources.staging import materialize


def _classified(t: Landed, *values: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Classified rows under the default profile, with the feed columns named in `values`."""
    return classify_rows(t.snapshots(), t.knobs("default"), values=values, carry=carry)


def _written(t: Landed, *values: str) -> DataFrame:
    return _classified(t, *values).filter(F.col("outcome") == "written")


def summarize_run(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts and distinct written products per snapshot (default profile)."""
    t = Landed(spark, folder)
    return Q.summarize_run(_classified(t, "group_id")).drop("profile")


def guard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish verdict per snapshot and settings profile."""
    t = Landed(spark, folder)
    k = t.knobs()
    summary = Q.guard_snapshot(Q.count_outcomes(t.snapshots(), k), k)
    return summary.select("snapshot_id", "profile", "rows", "written", "reject_ratio", "verdict")


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per reason code and snapshot, ranked."""
    t = Landed(spark, folder)
    return Q.reject_reasons(_classified(t)).select("snapshot_id", "reason_code", "count", "first_seq", "rank")


def reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects by reason across snapshots for every settings profile."""
    t = Landed(spark, folder)
    return Q.reject_trend(materialize(classify_rows(t.snapshots(), t.knobs(), values=()).select("profile", "reason_code", "snapshot_id"), "reasons"))


def top_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Top three and top five reject reasons per snapshot."""
    t = Landed(spark, folder)
    reasons = Q.reject_reasons(_classified(t))
    both = Q.top_reasons(reasons, 3).unionByName(Q.top_reasons(reasons, 5))
    return both.select("snapshot_id", "k", "reason_code", "count", "rank")


def sample_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 rejects of each snapshot in arrival order."""
    t = Landed(spark, folder)
    return Q.sample_rejects(_classified(t, "title")).select("snapshot_id", "pos", "seq", "item_id", "title", "reason_code")


def limit_accepted(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Classified rows up to the n-th written row of each snapshot."""
    t = Landed(spark, folder)
    return Q.limit_accepted(_classified(t), n).select("seq", "snapshot_id", F.col(ITEM).alias("item_id"), "outcome", "reason_code")


def assign_shards(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Stable shard and file name of every written row."""
    t = Landed(spark, folder)
    return assign_shards_op(_written(t, "item_id"), n).select("snapshot_id", "item_id", "shard", "file_name")


def shard_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per shard (empty shards included) for 1, 3, 7 and 64 shards."""
    t = Landed(spark, folder)
    written = materialize(_written(t, "item_id").select("snapshot_id", "item_id"), "written")
    ids = t.table("variant_snapshots").select("snapshot_id").distinct()
    out = None
    for n in (1, 3, 7, 64):
        stats = shard_stats_op(assign_shards_op(written, n), n, batches=ids)
        out = stats if out is None else out.unionByName(stats)
    return out


def check_feed_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of each settings profile."""
    return check_settings_op(Landed(spark, folder).table("feed_settings"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that landed after their snapshot's completion marker."""
    t = Landed(spark, folder)
    return late_arrivals_op(t.table("variant_snapshots"), t.table("snapshot_markers"))


def load_baseline_state(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline state for change detection from the saved state tables."""
    t = Landed(spark, folder)
    return C.baseline_state(t.table("feed_state"), t.table("state_manifests"))


def snapshot_state(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked fields of the written rows of every snapshot."""
    return C.snapshot_state(_written(Landed(spark, folder), "item_id", *STATE_FIELDS))


def _states(t: Landed, written: DataFrame | None = None) -> DataFrame:
    """Every snapshot's state, written once: seven narrow columns that all comparisons share."""
    return materialize(C.snapshot_state(_written(t, "item_id", *STATE_FIELDS) if written is None else written), "states")


def _history(t: Landed, states: DataFrame | None = None) -> DataFrame:
    states = _states(t) if states is None else states
    ids = t.table("variant_snapshots").select("snapshot_id").distinct()
    baseline = C.baseline_state(t.table("feed_state"), t.table("state_manifests"))
    return C.history_diff(states, ids, baseline)


def diff_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot and item: added, removed and change flags against the previous state."""
    d = _history(Landed(spark, folder))
    return d.select("snapshot_id", "item_id", *C.FLAGS, "first_run")


def added_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items new in each snapshot's state."""
    return _history(Landed(spark, folder)).filter(F.col("added")).select("snapshot_id", "item_id")


def removed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items gone from each snapshot's state, with their last group id."""
    d = _history(Landed(spark, folder)).filter(F.col("removed"))
    return d.select("snapshot_id", "item_id", F.col("old_group_id").alias("group_id"))


def changed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items on both sides whose price, stock or title changed."""
    d = C.changed_items(_history(Landed(spark, folder)))
    return d.select("snapshot_id", "item_id", "price_changed", "stock_changed", "title_changed")


def summarize_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change counts per snapshot."""
    t = Landed(spark, folder)
    ids = t.table("variant_snapshots").select("snapshot_id").distinct()
    return C.summarize_changes(_history(t), ids)


def _targets(d: DataFrame) -> DataFrame:
    return C.delta_targets(d, False).unionByName(C.delta_targets(d, True))


def delta_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Items to patch, with title changes off and on."""
    return _targets(_delta_inputs(Landed(spark, folder))[1]).select("snapshot_id", "include_title", "item_id")


def _delta_inputs(t: Landed):
    states = _states(t)
    return states, materialize(_history(t, states), "changes")


def lookup_delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of the stock-change targets that can be patched."""
    states, diff = _delta_inputs(Landed(spark, folder))
    return C.lookup_delta_rows(C.delta_targets(diff, False), states)


def _products(states: DataFrame, diff: DataFrame, include_title: bool) -> DataFrame:
    rows = C.lookup_delta_rows(C.delta_targets(diff, include_title), states)
    return C.build_delta(rows, include_title)


def build_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Delta products (variants nested) with titles off and on."""
    states, diff = _delta_inputs(Landed(spark, folder))
    return _products(states, diff, False).unionByName(_products(states, diff, True))


def batch_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Delta payloads of 500 products with idempotency keys."""
    states, diff = _delta_inputs(Landed(spark, folder))
    rows = materialize(C.lookup_delta_rows(C.delta_targets(diff, False), states), "delta-rows")
    return C.batch_delta(rows, C.number_products(rows))


def content_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent digest of each snapshot's written feed rows."""
    t = Landed(spark, folder)
    ids = t.table("variant_snapshots").select("snapshot_id").distinct()
    digests = C.content_digest(_written(t, *FEED_COLUMNS))
    joined = ids.join(digests, "snapshot_id", "left")
    return joined.select(
        "snapshot_id", F.coalesce(F.col("written_rows"), F.lit(0)).alias("written_rows"),
        F.coalesce(F.col("digest"), C.empty_digest()).alias("digest"),
    )


def item_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: when it was first added, last removed, how often it changed."""
    t = Landed(spark, folder)
    last = t.table("variant_snapshots").agg(F.max("snapshot_id")).collect()[0][0]
    return C.item_change_history(_history(t), F.lit(last))


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per snapshot: counters, verdict, digest, changes, top reasons."""
    t = Landed(spark, folder)
    k = t.knobs("default")
    c = _classified(t, *FEED_COLUMNS)
    summary = Q.guard_snapshot(Q.summarize_run(c), k).drop("profile", "reject_ratio")
    written = c.filter(F.col("outcome") == "written")
    digests = C.content_digest(written)
    ids = t.table("variant_snapshots").select("snapshot_id").distinct()
    changes = C.summarize_changes(_history(t, _states(t, written)), ids)
    reasons = Q.top_reasons(Q.reject_reasons(c), 5)
    text = reasons.groupBy("snapshot_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.concat_ws(":", "reason_code", F.col("count").cast("string")).alias("t")))).alias("_r")
    ).select("snapshot_id", F.array_join(F.transform("_r", lambda x: x["t"]), ", ").alias("top_reasons"))
    out = ids.join(summary, "snapshot_id", "left").join(digests.drop("written_rows"), "snapshot_id", "left")
    out = out.join(changes, "snapshot_id", "left").join(text, "snapshot_id", "left")
    first = F.col("first_run")
    return out.select(
        "snapshot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                         ("rows", "written", "skipped", "invalid", "duplicate", "products")],
        F.coalesce(F.col("verdict"), F.lit("no_rows")).alias("verdict"),
        F.coalesce(F.col("digest"), C.empty_digest()).alias("digest"),
        *[F.when(~first, F.col(c)).cast("long").alias(c) for c in ("added", "removed", "price_changed", "stock_changed")],
        F.coalesce(F.col("top_reasons"), F.lit("")).alias("top_reasons"),
    )


def preview_settings_change(spark: SparkSession, folder: str) -> DataFrame:
    """What each other settings profile would add to, drop from or change in the default feed."""
    t = Landed(spark, folder)
    k = t.knobs()
    others = [n for n in k.names if n != "default"]
    classified = classify_rows(t.snapshots(), k)
    # One profile at a time, so that only two feeds are shuffled at once.
    pairs = [C.compare_feeds(classified.filter(F.col("profile").isin("default", o)), "profile", "default", [o]) for o in others]
    changes = reduce(DataFrame.unionByName, [materialize(pair, "changes") for pair in pairs]) if others else C.compare_feeds(classified, "profile", "default", [])
    every = t.table("variant_snapshots").select("snapshot_id").distinct().withColumn("profile", F.explode(F.lit(others).cast("array<string>")))
    joined = every.join(changes, ["snapshot_id", "profile"], "left").fillna(0)
    return joined.select("snapshot_id", "profile", F.col("gained_items").alias("added_items"), F.col("lost_items").alias("removed_items"),
                         "changed_items", F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))


def product_fix_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, what keeps its variants out of the feed."""
    t = Landed(spark, folder)
    return Q.product_fix_list(_classified(t, carry=Q.RAW_IDS))


def explain_delistings(spark: SparkSession, folder: str) -> DataFrame:
    """For each item that left the feed, what became of it."""
    t = Landed(spark, folder)
    rows = _classified(t, "item_id", *STATE_FIELDS, carry=Q.RAW_IDS)
    return C.explain_delistings(_history(t, _states(t, rows.filter(F.col("outcome") == "written"))), rows)


def feed_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many feed rows have a value, per snapshot and feed column."""
    t = Landed(spark, folder)
    return Q.field_coverage(map_catalog(t.snapshots(), t.knobs("default")), t.table("variant_snapshots").select("snapshot_id"))


def feed_state_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when the feed showed each price, stock status and title."""
    t = Landed(spark, folder)
    return C.state_periods(_states(t), t.table("variant_snapshots").select("snapshot_id"))


def skip_unchanged_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish decision per snapshot with skipping off (default) and on (strict).

    The previous published snapshot's digest always equals the digest of the last
    snapshot that passed the guard (a passing snapshot is only held back when its
    digest equals the current one), so a window over the small per-snapshot table
    suffices; no sequential state is needed."""
    t = Landed(spark, folder)
    k = t.knobs("default", "strict")
    c = classify_rows(t.snapshots(), k)
    summary = Q.guard_snapshot(Q.summarize_run(c), k)
    digests = C.content_digest(c.filter(F.col("outcome") == "written"), keys=("snapshot_id", "profile"))
    table = summary.join(digests.drop("written_rows"), ["snapshot_id", "profile"], "left")
    table = table.withColumn("digest", F.coalesce(F.col("digest"), C.empty_digest()))
    passed = F.col("verdict") == "pass"
    w = Window.partitionBy("profile").orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(passed, F.col("digest")), ignorenulls=True).over(w)
    table = table.withColumn("guard_passed", passed).withColumn("unchanged", F.coalesce(F.col("digest") == prev, F.lit(False)))
    skipping = k.skip_upload_when_unchanged
    return table.select(
        "snapshot_id", "profile", "guard_passed", "unchanged",
        (F.col("guard_passed") & ~(F.col("unchanged") & skipping)).alias("published"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
LATE_ARRIVALS_SQL = """
WITH done AS (
  SELECT snapshot_id, min(marked_at) AS completed_at
  FROM snapshot_markers WHERE status = 'complete' GROUP BY snapshot_id
)
SELECT v.snapshot_id,
       bool_or(d.completed_at IS NOT NULL) AS complete,
       count(*) AS rows,
       count(*) FILTER (WHERE v.landed_at > d.completed_at) AS late_rows,
       max(v.landed_at) AS last_landed_at
FROM variant_snapshots v LEFT JOIN done d USING (snapshot_id)
GROUP BY v.snapshot_id
"""

LOAD_BASELINE_STATE_SQL = """
WITH newest AS (
  SELECT * FROM state_manifests ORDER BY run_id DESC LIMIT 1
), usable AS (
  SELECT run_id FROM newest
  WHERE version = 2 AND generated_at IS NOT NULL AND content_sha256 IS NOT NULL
)
SELECT DISTINCT item_id,
       coalesce(availability, '') AS availability, coalesce(price, '') AS price,
       coalesce(sale_price, '') AS sale_price, coalesce(title, '') AS title, coalesce(group_id, '') AS group_id
FROM feed_state WHERE run_id IN (SELECT run_id FROM usable)
"""
