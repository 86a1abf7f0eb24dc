"""Outcome of every catalog row: skipped, invalid, duplicate or written.

Deduplication keeps the first *valid* row per item id within a batch (a snapshot,
a bulk file, a paged export). Ids with several valid rows, usually few, are aggregated to
their first (arrival order, row id) and joined back; every other valid row is first by
definition. That table is written first, so Spark knows its size: it broadcasts a small one
and leaves the wide rows where they are. In a shuffled join, rejected rows carry a spread-out
key, so they never pile up on one empty id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.config import Knobs
from feedloom.operators.mapping import feed_values, prepare_for_profiles, screen_variants
from feedloom.operators.validation import problems
from feedloom.schema import FEED_COLUMNS
from feedloom.sources.catalog import ROW_ID
from feedloom.sources.staging import materialize


# Numeric ids of a row's variant and product, before any metafield or length limit.
ITEM, PRODUCT_ID = "_item_num", "_product_num"
# The variant's own title, which the reject lists show for skipped rows.
RAW_TITLE = "_raw_title"
# Columns whose feed values always pass validation: a description falls back to the title, which
# screening requires, and is cut to its limit. So checking a row needs no HTML work.
SOUND = ("description",)


def _position(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order], F.col(ROW_ID))


def mapped_rows(df: DataFrame, k: Knobs) -> DataFrame:
    """Screen every row, attach the feed values and the validation problems
    (problems only for rows that pass screening)."""
    if ROW_ID not in df.columns:
        # in-memory input: a generated id, fixed once the mapped rows are staged
        df = df.withColumn(ROW_ID, F.monotonically_increasing_id())
    if "profile" not in df.columns:
        df = k.attach(prepare_for_profiles(df) if k.multi else df)
    screened = screen_variants(df, k)
    passing = F.col("skip_code").isNull()
    mapped = feed_values(screened, k, rows=passing)
    return mapped.withColumn("problems", F.when(passing, problems(mapped, SOUND)))


def first_valid(checked: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """Per (keys, profile, item) with several valid rows: the position of the first one."""
    valid = F.col("skip_code").isNull() & (F.size(F.col("problems")) == 0)
    return (
        checked.filter(valid)
        .groupBy(*keys, "profile", F.col(ITEM).alias("_dkey"))
        .agg(F.min(_position(order)).alias("_first"), F.count(F.lit(1)).alias("_valid"))
        .filter("_valid > 1").drop("_valid")
    )


def classify_mapped(checked: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",), stage: bool = False) -> DataFrame:
    """Outcome, reason_code and reason for mapped rows."""
    repeated = first_valid(checked, keys, order)
    repeated = materialize(repeated, "repeated-ids") if stage else repeated
    valid = F.col("skip_code").isNull() & (F.size(F.col("problems")) == 0)
    # Rejected rows never match; their key is a sentinel (ids never start with
    # U+0000) spread over many values, so they do not pile up on one empty id.
    spread = F.concat(F.lit("\u0000"), F.xxhash64(F.col("seq"), F.col(ROW_ID)).cast("string"))
    dkey = F.when(valid, F.col(ITEM)).otherwise(spread)
    joined = checked.withColumn("_dkey", dkey).join(repeated, [*keys, "profile", "_dkey"], "left")
    is_first = F.coalesce(_position(order) == F.col("_first"), F.lit(True))
    outcome = (
        F.when(F.col("skip_code").isNotNull(), F.lit("skipped"))
        .when(F.size(F.col("problems")) > 0, F.lit("invalid"))
        .when(~is_first, F.lit("duplicate"))
        .otherwise(F.lit("written"))
    )
    reason_code = (
        F.when(outcome == "skipped", F.col("skip_code"))
        .when(outcome == "invalid", F.lit("invalid"))
        .when(outcome == "duplicate", F.lit("duplicate"))
    )
    reason = (
        F.when(outcome == "invalid", F.array_join(F.slice(F.col("problems"), 1, 3), "; "))
        .otherwise(reason_code)
    )
    return joined.withColumns({"outcome": outcome, "reason_code": reason_code, "reason": reason}).drop(
        "_dkey", "_first"
    )


def classify_rows(
    df: DataFrame, k: Knobs, keys: Sequence[str] = ("snapshot_id",), stage: bool = True,
    order: Sequence[str] = ("seq",), carry: Sequence[str] = (), values: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """Every row with its outcome and the feed values it maps to.

    Returns seq, keys, profile, outcome, reason_code, reason, skip_code, problems, the row's
    full item id, the row id, the feed columns named by `values`, the columns of `order`
    (arrival order) and those to `carry` along. With `stage` these columns are written once to
    the workspace, so whoever reads the result doesn't map the catalog again."""
    mapped = mapped_rows(df, k)
    titles = [RAW_TITLE] if "title" in values else []
    rest = ["skip_code", "problems", ITEM, ROW_ID, *values, *titles, *order, *carry]
    checked = mapped.select(*dict.fromkeys(["seq", *keys, "profile", *rest]))
    if stage:
        checked = materialize(checked, "mapped")
    out = classify_mapped(checked, keys, order, stage)
    return out.select(*dict.fromkeys(["seq", *keys, "profile", "outcome", "reason_code", "reason", *rest]))


def written_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "written")


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") != "written")
