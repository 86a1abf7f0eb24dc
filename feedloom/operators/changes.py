"""Change detection between feed states, and the stock/title delta derived from it.

A state is one row per item with its tracked fields as text ('' for absent). The
diff is a full outer join on the item key; every later step is a filter, a
semi-join or an aggregate over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedloom.functions.text import clamp
from feedloom.operators.classify import ITEM, PRODUCT_ID
from feedloom.operators.ordering import positions
from feedloom.schema import (
    AVAILABILITY_VALUES, DELTA_AVAILABLE, DELTA_BATCH_SIZE, FEED_COLUMNS, MAX_LENGTHS, STATE_FIELDS, STATE_VERSION,
)

FLAGS = ("added", "removed", "price_changed", "stock_changed", "title_changed")


def snapshot_state(written: DataFrame, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Tracked fields of written feed rows, NULL as ''."""
    return written.select(*keys, "item_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATE_FIELDS])


def baseline_state(feed_state: DataFrame, manifests: DataFrame) -> DataFrame:
    """Rows of the newest saved state, or nothing when that state's manifest is of
    another version or lacks its timestamp or digest (a first run). Older states are
    never used instead."""
    newest = manifests.orderBy(F.desc("run_id")).limit(1)
    usable = newest.filter(
        (F.col("version") == STATE_VERSION) & F.col("generated_at").isNotNull() & F.col("content_sha256").isNotNull()
    ).select("run_id")
    rows = feed_state.join(usable, "run_id", "left_semi")
    state = rows.select("item_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATE_FIELDS])
    return state.dropDuplicates(["item_id"])


def diff_states(old: DataFrame, new: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per item in old or new (within each key group): added, removed and, for items
    on both sides, price/stock/title change flags. A group_id change alone sets none."""
    o = old.select(*keys, "item_id", F.lit(True).alias("_in_old"), *[F.col(c).alias(f"old_{c}") for c in STATE_FIELDS])
    n = new.select(*keys, "item_id", F.lit(True).alias("_in_new"), *[F.col(c).alias(f"new_{c}") for c in STATE_FIELDS])
    j = o.join(n, [*keys, "item_id"], "full_outer")
    both = F.coalesce(F.col("_in_old") & F.col("_in_new"), F.lit(False))

    def changed(*fields: str) -> Column:
        diff = None
        for f in fields:
            d = ~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))
            diff = d if diff is None else diff | d
        return both & diff

    return j.select(
        *keys,
        "item_id",
        F.col("_in_old").isNull().alias("added"),
        F.col("_in_new").isNull().alias("removed"),
        changed("price", "sale_price").alias("price_changed"),
        changed("availability").alias("stock_changed"),
        changed("title").alias("title_changed"),
        *[F.coalesce(F.col(f"old_{c}"), F.lit("")).alias(f"old_{c}") for c in ("group_id", "title", "price")],
    )


def previous_snapshots(snapshot_ids: DataFrame) -> DataFrame:
    """(snapshot_id, prev_snapshot_id) over the distinct snapshot ids; the list holds
    one row per snapshot, so ranking it centrally is cheap."""
    w = Window.orderBy("snapshot_id")
    return snapshot_ids.select("snapshot_id").distinct().withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))


def history_diff(states: DataFrame, snapshot_ids: DataFrame, baseline: DataFrame) -> DataFrame:
    """diff_states for every snapshot against the previous snapshot's state (the
    baseline for the first one), with first_run = old side empty."""
    chain = previous_snapshots(snapshot_ids)
    carried = states.join(
        chain.filter(F.col("prev_snapshot_id").isNotNull()).select(
            F.col("prev_snapshot_id").alias("_from"), F.col("snapshot_id").alias("_to")
        ),
        F.col("snapshot_id") == F.col("_from"),
    ).select(F.col("_to").alias("snapshot_id"), "item_id", *STATE_FIELDS)
    first = chain.filter(F.col("prev_snapshot_id").isNull()).select("snapshot_id")
    # the baseline feeds the first snapshot: a one-row table tags its rows with that id
    first_id = first.agg(F.min("snapshot_id").alias("snapshot_id")).withColumn("_one", F.lit(1))
    base_rows = baseline.withColumn("_one", F.lit(1)).join(first_id, "_one").drop("_one")
    old = carried.unionByName(base_rows.select("snapshot_id", "item_id", *STATE_FIELDS))
    diff = diff_states(old, states, ["snapshot_id"])
    old_sizes = old.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_old_rows"))
    flagged = diff.join(old_sizes, "snapshot_id", "left")
    return flagged.withColumn("first_run", F.coalesce(F.col("_old_rows"), F.lit(0)) == 0).drop("_old_rows")


def compare_feeds(classified: DataFrame, key: str, base: str, others: list[str]) -> DataFrame:
    """Per feed in `others` and snapshot: items that only the feed named `base` has, that only
    this one has, and that both have with different values, and in which columns. `key` names a
    row's feed. Values are compared by 64-bit hashes, one a column, so that rows stay narrow."""
    written = classified.filter(F.col("outcome") == "written")
    marked = written.select(key, "snapshot_id", "item_id", F.array(*[F.xxhash64(v) for v in feed_values_in_order(written)]).alias("values"))
    feeds = marked.groupBy("snapshot_id", "item_id").agg(F.map_from_entries(F.collect_list(F.struct(key, "values"))).alias("by_feed"))
    rows = feeds.select("snapshot_id", "by_feed", F.explode(F.array(*[F.lit(o) for o in others])).alias(key))
    old, new = F.col("by_feed")[base], F.col("by_feed")[F.col(key)]
    rows = rows.select(key, "snapshot_id", old.alias("old"), new.alias("new"))
    counts = rows.groupBy(key, "snapshot_id").agg(
        F.count_if(F.expr("new IS NULL AND old IS NOT NULL")).alias("lost_items"),
        F.count_if(F.expr("old IS NULL AND new IS NOT NULL")).alias("gained_items"),
        F.count_if(F.expr("old != new")).alias("changed_items"),
        *[F.coalesce(F.bool_or(F.col("old")[i] != F.col("new")[i]), F.lit(False)).alias(f"_{c}") for i, c in enumerate(FEED_COLUMNS)],
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in FEED_COLUMNS]))
    return counts.select(key, "snapshot_id", "lost_items", "gained_items", "changed_items", changed.alias("changed_columns"))


def summarize_changes(diff: DataFrame, snapshot_ids: DataFrame | None = None) -> DataFrame:
    """Per snapshot: counts of each flag, and first_run."""
    counts = diff.groupBy("snapshot_id").agg(
        *[F.count_if(F.col(f)).alias(f) for f in FLAGS], F.bool_or("first_run").alias("first_run")
    )
    if snapshot_ids is None:
        return counts
    every = snapshot_ids.select("snapshot_id").distinct()
    joined = every.join(counts, "snapshot_id", "left")
    return joined.select(
        "snapshot_id",
        *[F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f) for f in FLAGS],
        F.coalesce(F.col("first_run"), F.lit(True)).alias("first_run"),
    )


def changed_items(diff: DataFrame) -> DataFrame:
    return diff.filter(F.col("price_changed") | F.col("stock_changed") | F.col("title_changed"))


def delta_targets(diff: DataFrame, include_title: bool | Column) -> DataFrame:
    """Items to patch: stock changes, plus title changes when enabled; nothing on a
    first run; never additions, removals or price-only changes."""
    inc = include_title if isinstance(include_title, Column) else F.lit(bool(include_title))
    wanted = F.col("stock_changed") | (inc & F.col("title_changed"))
    return diff.filter(~F.col("first_run") & wanted).select(
        *[c for c in ("snapshot_id",) if c in diff.columns], "item_id", inc.alias("include_title")
    )


def lookup_delta_rows(targets: DataFrame, state: DataFrame, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Current state of the distinct targets that have a parent product and a usable
    availability (unknown, empty and illegal values are dropped)."""
    usable = [a for a in AVAILABILITY_VALUES if a != "unknown"]
    good = state.filter((F.col("group_id") != "") & F.col("availability").isin(*usable))
    ids = targets.select(*keys, "item_id").distinct()
    return good.join(ids, [*keys, "item_id"], "left_semi").select(*keys, "item_id", "availability", "title", "group_id")


def _delta_title(include_title: bool | Column) -> Column:
    inc = include_title if isinstance(include_title, Column) else F.lit(bool(include_title))
    return F.when(inc & (F.col("title") != ""), clamp(F.col("title"), MAX_LENGTHS["title"]))


def build_delta(rows: DataFrame, include_title: bool | Column, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Nest variants under their product: id = group_id, variants sorted by item id,
    each with {available, status} and, when enabled, its non-empty clamped title."""
    inc = include_title if isinstance(include_title, Column) else F.lit(bool(include_title))
    variant = F.struct(
        F.col("item_id").alias("id"),
        F.struct(
            F.col("availability").isin(*DELTA_AVAILABLE).alias("available"), F.col("availability").alias("status")
        ).alias("availability"),
        _delta_title(inc).alias("title"),
    )
    grouped = rows.withColumn("include_title", inc).groupBy(*keys, "include_title", "group_id").agg(
        F.array_sort(F.collect_list(variant)).alias("variants")
    )
    return grouped.select(*keys, "include_title", F.col("group_id").alias("id"), "variants")


def number_products(rows: DataFrame, keys: Sequence[str] = ("snapshot_id",), size: int = DELTA_BATCH_SIZE) -> DataFrame:
    """Position and payload number of each product, in the order of their smallest item ids.
    Only one narrow row per product is sorted."""
    firsts = rows.groupBy(*keys, "group_id").agg(F.min("item_id").alias("first_item"))
    ranked = positions(firsts, list(keys), F.col("first_item"))
    return ranked.select(*keys, "group_id", "pos", F.floor(F.col("pos") / F.lit(size)).cast("int").alias("batch_no"))


def _payload_variant(v: Column) -> Column:
    # JSON keys in sorted order: availability{available, status}, id, title
    return F.struct(
        F.struct(v["availability"]["available"].alias("available"), v["availability"]["status"].alias("status")).alias(
            "availability"
        ),
        v["id"].alias("id"),
        v["title"].alias("title"),
    )


def batch_delta(rows: DataFrame, numbers: DataFrame, include_title: bool = False, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Delta rows as payloads of consecutive products, by their `numbers`, with counts, compact
    sorted-key JSON and a 32-hex SHA-256 key. Only here are variants nested."""
    products = build_delta(rows, include_title, keys).withColumnRenamed("id", "group_id").join(numbers, [*keys, "group_id"])
    product = F.struct(
        "pos", F.struct(F.col("group_id").alias("id"), F.transform("variants", _payload_variant).alias("variants")).alias("p"))
    batches = products.groupBy(*keys, "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("product_count"),
        F.sum(F.size("variants")).cast("int").alias("variant_count"),
        F.array_sort(F.collect_list(product)).alias("_products"),
    )
    payload = F.to_json(F.struct(F.transform("_products", lambda x: x["p"]).alias("products")))
    out = batches.withColumn("payload", payload)
    return out.select(
        *keys, "batch_no", "product_count", "variant_count", "payload",
        F.substring(F.sha2(F.col("payload"), 256), 1, 32).alias("idempotency_key"),
    )


def delta_variant_rows(rows: DataFrame, numbers: DataFrame, include_title: bool = False, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """One row per delta variant with its product and payload number. No variants are collected."""
    return rows.join(numbers, [*keys, "group_id"]).select(
        *keys, "batch_no", "group_id", "item_id", F.col("availability").isin(*DELTA_AVAILABLE).alias("available"),
        F.col("availability").alias("status"), _delta_title(include_title).alias("title"))


def feed_values_in_order(df: DataFrame) -> list[Column]:
    """The feed columns so that equal values look equal: a map's entries are stored in some
    order, which means nothing."""
    types = dict(df.dtypes)
    return [F.array_sort(F.map_entries(c)).alias(c) if types[c].startswith("map") else F.col(c) for c in FEED_COLUMNS]


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's feed values. Rows with equal values have equal digests."""
    return F.sha2(F.to_json(F.struct(*feed_values_in_order(df))), 256)


def content_digest(written: DataFrame, keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Order-independent fingerprint of the written feed rows of each batch.

    Each row is hashed (SHA-256 of its JSON); four 60-bit slices of the hashes are
    summed exactly as decimals and hashed again with the row count. The result
    depends only on the multiset of rows, never on order or partitioning."""
    slices = [F.conv(F.substring(row_digest(written), 1 + 15 * i, 15), 16, 10).cast("decimal(28,0)") for i in range(4)]
    agg = written.select(*keys, *[s.alias(f"_h{i}") for i, s in enumerate(slices)]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("written_rows"), *[F.sum(f"_h{i}").alias(f"_s{i}") for i in range(4)]
    )
    parts = [F.col("written_rows").cast("string")] + [F.col(f"_s{i}").cast("string") for i in range(4)]
    return agg.select(*keys, "written_rows", F.sha2(F.concat_ws(":", *parts), 256).alias("digest"))


def empty_digest() -> Column:
    """Digest of a batch with no written rows."""
    return F.sha2(F.lit("0:0:0:0:0"), 256)


def item_change_history(diff: DataFrame, last_snapshot: Column) -> DataFrame:
    """Per item over the whole history: first added, last removed, number of price,
    stock and title changes, and presence in the last snapshot's state."""
    return diff.groupBy("item_id").agg(
        F.min(F.when(F.col("added"), F.col("snapshot_id"))).alias("first_seen"),
        F.max(F.when(F.col("removed"), F.col("snapshot_id"))).alias("last_removed"),
        *[F.count_if(F.col(f)).cast("int").alias(f.replace("_changed", "_changes")) for f in ("price_changed", "stock_changed", "title_changed")],
        F.coalesce(F.bool_or((F.col("snapshot_id") == last_snapshot) & ~F.col("removed")), F.lit(False)).alias("present_in_last"),
    )


def explain_delistings(diff: DataFrame, classified: DataFrame) -> DataFrame:
    """Why each removed item left the feed: its rows are `rejected` now, only the variant is gone
    (`variant_gone`), or its whole product (`product_gone`), with the codes of rejected rows.

    `diff` is `history_diff`'s result; `classified` has the rows' full item and product ids."""
    removed = diff.filter("removed").select("snapshot_id", "item_id", *[F.col(f"old_{c}").alias(c) for c in ("group_id", "title", "price")])
    group = F.when(F.col(PRODUCT_ID) != "", F.col(PRODUCT_ID)).otherwise(F.col(ITEM))
    codes = F.when(F.col("outcome") == "skipped", F.array("skip_code")).when(F.col("outcome") == "invalid", F.col("problems"))
    rows = classified.select("snapshot_id", clamp(F.col(ITEM), MAX_LENGTHS["item_id"]).alias("item_id"), group.alias("group_id"), codes.alias("codes"))
    # Only rows of removed items are grouped, and a code counts once in each task.
    own = rows.join(removed.select("snapshot_id", "item_id"), ["snapshot_id", "item_id"], "left_semi").withColumn("code", F.explode_outer("codes"))
    items = own.groupBy("snapshot_id", "item_id").agg(F.array_sort(F.collect_set("code")).alias("problems"), F.lit(True).alias("exported"))
    groups = rows.where("group_id != ''").select("snapshot_id", "group_id").distinct().withColumn("sold", F.lit(True))
    cause = F.when(F.col("exported"), "rejected").when(F.col("sold"), "variant_gone").otherwise("product_gone")
    found = removed.join(items, ["snapshot_id", "item_id"], "left").join(groups, ["snapshot_id", "group_id"], "left")
    return found.select("snapshot_id", "item_id", "group_id", "title", "price", cause.alias("cause"),
                        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"))


def state_periods(states: DataFrame, snapshot_ids: DataFrame) -> DataFrame:
    """From when to when each item stood in the feed with the same tracked fields.

    A period runs from `valid_from` up to the snapshot `valid_to`, in which the item is `removed`
    or `changed` (`ended_by`); both are null while it lasts. An item has at most one row per
    snapshot, so windows over items stay small."""
    days = snapshot_ids.select("snapshot_id").distinct()
    line = Window.orderBy("snapshot_id")
    days = F.broadcast(days.select("snapshot_id", F.row_number().over(line).alias("day"), F.lead("snapshot_id").over(line).alias("following")))
    item = Window.partitionBy("item_id").orderBy("day")
    same = F.lit(True)
    for c in STATE_FIELDS:
        same = same & F.lag(c).over(item).eqNullSafe(F.col(c))
    goes_on = same & (F.lag("day").over(item) == F.col("day") - 1)
    rows = states.join(days, "snapshot_id").select(
        "item_id", "snapshot_id", "day", "following", *STATE_FIELDS, F.coalesce(~goes_on, F.lit(True)).cast("int").alias("opens"), F.lead("day").over(item).alias("next"))
    periods = rows.withColumn("period", F.sum("opens").over(item)).groupBy("item_id", "period", *STATE_FIELDS).agg(
        F.min("snapshot_id").alias("valid_from"), F.max_by(F.struct("following", "day", "next"), "day").alias("last"))
    last = F.col("last")
    ended = F.when(last.following.isNotNull(), F.when(last.next == last.day + 1, "changed").otherwise("removed"))
    return periods.select("item_id", "valid_from", last.following.alias("valid_to"), *STATE_FIELDS, ended.alias("ended_by"))
