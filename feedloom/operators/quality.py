"""Run counters, the publish guard, reject reasons and the row limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedloom.config import Knobs
from feedloom.functions.text import clamp
from feedloom.operators.classify import ITEM, PRODUCT_ID, RAW_TITLE, SOUND, mapped_rows
from feedloom.schema import FEED_COLUMNS, REJECT_SAMPLE_SIZE, REJECT_TITLE_LIMIT
from feedloom.sources.catalog import ROW_ID
from feedloom.sources.staging import materialize

RAW_IDS = (ITEM, PRODUCT_ID)
OUTCOMES = ("written", "skipped", "invalid", "duplicate")


def summarize_run(classified: DataFrame, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Per batch (and profile): rows, each outcome's count, distinct written products."""
    written = F.col("outcome") == "written"
    return classified.groupBy(*keys, "profile").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
        F.count_distinct(F.when(written, F.col("group_id"))).alias("products"),
    )


def count_outcomes(df: DataFrame, k: Knobs, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Per batch and settings profile: rows and each outcome's count, straight from the catalog.

    Of an item's valid rows one is written and the rest are duplicates, so counts by item are
    enough: one row per item holds those of all profiles. Nothing is staged, and tasks add up
    their own rows before the shuffle, so that neither a frequent id nor more profiles grow it."""
    valid = F.col("skip_code").isNull() & (F.size("problems") == 0)
    kind = F.when(F.col("skip_code").isNotNull(), "skipped").when(~valid, "invalid").otherwise("valid")
    checked = mapped_rows(df, k).select(*keys, "profile", F.when(valid, F.col(ITEM)).alias(ITEM), kind.alias("kind"))
    counts = {(i, x): F.count_if((F.col("profile") == name) & (F.col("kind") == x)) for i, name in enumerate(k.names) for x in ("skipped", "invalid", "valid")}
    items = checked.groupBy(*keys, ITEM).agg(*[c.alias(f"{x}_{i}") for (i, x), c in counts.items()])
    totals = items.groupBy(*keys).agg(F.array(*[
        F.struct(F.lit(name).alias("profile"), F.count_if(F.col(f"valid_{i}") > 0).alias("written"),
                 F.sum(f"skipped_{i}").alias("skipped"), F.sum(f"invalid_{i}").alias("invalid"), F.sum(f"valid_{i}").alias("valid"))
        for i, name in enumerate(k.names)]).alias("runs"))
    runs = totals.select(*keys, F.explode("runs").alias("run")).select(*keys, "run.*")
    return runs.select(*keys, "profile", (F.col("valid") + F.col("skipped") + F.col("invalid")).alias("rows"), "written", "skipped", "invalid",
                       (F.col("valid") - F.col("written")).alias("duplicate"))


def guard_snapshot(summary: DataFrame, k: Knobs) -> DataFrame:
    """Add reject_ratio and verdict: no_rows, below_min_rows, too_many_rejects or pass
    (tested in that order; a ratio equal to the maximum passes)."""
    ratio = F.when(F.col("rows") > 0, (F.col("rows") - F.col("written")) / F.col("rows"))
    verdict = (
        F.when(F.col("written") == 0, F.lit("no_rows"))
        .when(F.col("written") < k.min_rows, F.lit("below_min_rows"))
        .when(ratio > k.max_reject_ratio, F.lit("too_many_rejects"))
        .otherwise(F.lit("pass"))
    )
    return summary.withColumns({"reject_ratio": ratio.cast("double"), "verdict": verdict})


def field_coverage(mapped: DataFrame, snapshot_ids: DataFrame) -> DataFrame:
    """Per snapshot and feed column: mapped rows, those with a value (null, empty text and empty
    lists have none), their share, and the share in the snapshot before."""
    types = dict(mapped.dtypes)

    def given(c: str) -> Column:
        return F.lit(True) if c in SOUND else F.col(c) != "" if types[c] == "string" else F.size(c) > 0 if types[c].startswith(("array", "map")) else F.col(c).isNotNull()

    counts = mapped.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(given(c)) for c in FEED_COLUMNS]).alias("filled"))
    every = snapshot_ids.select("snapshot_id").distinct().join(counts, "snapshot_id", "left")
    columns = F.posexplode(F.array(*map(F.lit, FEED_COLUMNS))).alias("at", "feed_column")
    rows = every.select("snapshot_id", "rows", "filled", columns).select(
        "snapshot_id", "feed_column", (F.col("at") + 1).alias("position"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.get("filled", F.col("at")), F.lit(0)).cast("long").alias("filled"))
    shares = rows.withColumn("share", F.try_divide("filled", "rows"))
    return shares.withColumn("previous_share", F.lag("share").over(Window.partitionBy("feed_column").orderBy("snapshot_id")))


def reject_reasons(classified: DataFrame, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Per batch and reason code: count, first seq, and rank (largest count first,
    ties by first seq). The reason table is tiny, so ranking it is cheap."""
    rejected = classified.filter(F.col("outcome") != "written")
    counts = rejected.groupBy(*keys, "profile", "reason_code").agg(
        F.count(F.lit(1)).alias("count"), F.min("seq").alias("first_seq")
    )
    w = Window.partitionBy(*keys, "profile").orderBy(F.desc("count"), F.asc("first_seq"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def reject_trend(classified: DataFrame) -> DataFrame:
    """Per profile, reason code and snapshot: rejects and their share of all rows, beside the
    values of the snapshot before. Snapshots without such rejects count 0."""
    keys = ["profile", "reason_code", "snapshot_id"]
    counts = classified.groupBy(*keys).agg(F.count(F.lit(1)).alias("rejects"))
    totals = counts.groupBy("profile", "snapshot_id").agg(F.sum("rejects").alias("rows"))
    found = counts.filter(F.col("reason_code").isNotNull())
    every = found.select("profile", "reason_code").distinct().join(totals, "profile")
    rejects = F.coalesce(F.col("rejects"), F.lit(0))
    trend = every.join(found, keys, "left").select(*keys, rejects.alias("rejects"), (rejects / F.col("rows")).alias("share"))
    before = Window.partitionBy("profile", "reason_code").orderBy("snapshot_id")
    return trend.withColumns({f"previous_{c}": F.lag(c).over(before) for c in ("rejects", "share")})


def top_reasons(reasons: DataFrame, k: int) -> DataFrame:
    """Reasons ranked at most k."""
    return reasons.filter(F.col("rank") <= k).withColumn("k", F.lit(k).cast("int"))


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows as the rejects file lists them: the raw variant title for skipped
    rows, the feed title otherwise, clamped to 120; absent values as ''."""
    rejected = classified.filter(F.col("outcome") != "written")
    title = F.when(F.col("outcome") == "skipped", F.col(RAW_TITLE)).otherwise(F.col("title"))
    return rejected.withColumns(
        {
            "item_id": F.coalesce(F.col(ITEM), F.lit("")),
            "title": F.coalesce(clamp(title, REJECT_TITLE_LIMIT), F.lit("")),
            "reason": F.coalesce(F.col("reason"), F.lit("")),
        }
    )


def sample_rejects(classified: DataFrame, keys: Sequence[str] = ("snapshot_id",), n: int = REJECT_SAMPLE_SIZE) -> DataFrame:
    """The first n rejects of each batch in arrival order, with 1-based `pos`. Spark keeps
    only n rows per batch in each task before it ranks them."""
    rejects = reject_rows(classified).select(*keys, "profile", "seq", ROW_ID, "item_id", "title", "reason_code", "reason")
    arrival = Window.partitionBy(*keys, "profile").orderBy("seq", ROW_ID)
    return rejects.withColumn("pos", F.row_number().over(arrival)).filter(F.col("pos") <= n)


def product_fix_list(classified: DataFrame) -> DataFrame:
    """Per snapshot and product with skipped or invalid rows: how many, the items that are missing
    from the feed because of them, the written rows, and every problem code, sorted.

    `classified` carries RAW_IDS. Rows without any id share the empty group."""
    group = F.when(F.col(PRODUCT_ID) != "", F.col(PRODUCT_ID)).otherwise(F.col(ITEM))
    codes = F.when(F.col("outcome") == "skipped", F.array("skip_code")).when(F.col("outcome") == "invalid", F.col("problems"))
    rows = materialize(classified.select("snapshot_id", group.alias("group_id"), F.col(ITEM).alias("item"), "outcome", codes.alias("codes")), "fixes")
    rejected = F.col("outcome").isin("skipped", "invalid")
    written = rows.filter(F.col("outcome") == "written").select("snapshot_id", "item").distinct()
    missing = rows.filter(rejected & (F.col("item") != "")).select("snapshot_id", "group_id", "item").distinct().join(
        written, ["snapshot_id", "item"], "left_anti").groupBy("snapshot_id", "group_id").agg(F.count(F.lit(1)).alias("missing_items"))
    problems = rows.filter(rejected).select("snapshot_id", "group_id", F.explode("codes").alias("code")).groupBy("snapshot_id", "group_id").agg(
        F.array_sort(F.collect_set("code")).alias("problems"))
    counts = rows.groupBy("snapshot_id", "group_id").agg(
        F.count_if(rejected).alias("rejected_rows"), F.count_if(F.col("outcome") == "written").alias("written_items"))
    keys = ["snapshot_id", "group_id"]
    return counts.join(problems, keys).join(missing, keys, "left").fillna(0, ["missing_items"]).select(
        *keys, "rejected_rows", "missing_items", "written_items", "problems")


def cutoffs(written: DataFrame, n: int, groups: Sequence[str], ranges: int = 1024) -> DataFrame:
    """Per group the n-th row's (seq, row id), for groups with at least n rows.

    Rows are counted by ranges of `seq`, and only the range that holds the n-th row is ranked.
    Ranges split each group's span of `seq` evenly and are split again while one holds many
    more rows than asked for."""
    rows, before = written.select(*groups, "seq", ROW_ID), F.lit(0).cast("long")
    spans = rows.groupBy(*groups).agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= n)
    spans = materialize(spans.withColumn("before", before), "spans")
    while spans.where((F.col("rows") > ranges) & (F.col("high") > F.col("low"))).limit(1).count():
        width = F.ceil((F.col("high") - F.col("low") + 1) / F.lit(ranges)).cast("long")
        inside = rows.join(F.broadcast(spans.drop("rows")), list(groups)).where("seq BETWEEN low AND high")
        counted = inside.groupBy(*groups, "before", "low", "high", F.floor((F.col("seq") - F.col("low")) / width).alias("range"), width.alias("width")).agg(F.count(F.lit(1)).alias("rows"))
        earlier = F.sum("rows").over(Window.partitionBy(*groups).orderBy("range")) - F.col("rows") + F.col("before")
        hit = counted.withColumn("before", earlier).where((F.col("before") < n) & (F.col("before") + F.col("rows") >= n))
        low = F.col("low") + F.col("range") * F.col("width")
        spans = materialize(hit.select(*groups, low.alias("low"), F.least("high", low + F.col("width") - 1).alias("high"), "rows", "before"), "spans")
    inside = rows.join(F.broadcast(spans.drop("rows")), list(groups)).where("seq BETWEEN low AND high")
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("seq", ROW_ID)) + F.col("before")
    return inside.withColumn("rank", rank).where(F.col("rank") == n).select(*groups, F.struct("seq", ROW_ID).alias("_cut"))


def limit_accepted(classified: DataFrame, n: int, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Rows up to and including the n-th written row of each batch in arrival order
    (0 = no limit). Outcomes are unchanged; later copies of the cutoff row are cut."""
    if n <= 0:
        return classified
    last = cutoffs(classified.filter(F.col("outcome") == "written"), n, [*keys, "profile"])
    joined = classified.join(F.broadcast(last), [*keys, "profile"], "left")
    kept = joined.filter(F.col("_cut").isNull() | (F.struct("seq", ROW_ID) <= F.col("_cut")))
    return kept.drop("_cut")
