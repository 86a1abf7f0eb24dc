"""Reject reports and settings checks against counts made by hand."""

from pyspark.sql import functions as F

from feedloom.operators.changes import compare_feeds
from feedloom.operators.quality import reject_reasons, reject_trend, top_reasons
from feedloom.operators.settings_check import check_feed_settings
from feedloom.schema import FEED_COLUMNS

ROWS = [(1, 1, "no_url"), (1, 2, "bad_price"), (1, 3, "bad_price"), (1, 4, None), (2, 1, "duplicate"), (2, 2, None),
        (2, 3, "no_url"), (2, 4, None)]


def _classified(spark):
    df = spark.createDataFrame(ROWS, "snapshot_id long, seq long, reason_code string")
    outcome = F.when(F.col("reason_code").isNull(), "written").otherwise("skipped")
    return df.withColumns({"profile": F.lit("default"), "outcome": outcome})


def test_reasons_are_ranked(spark):
    reasons = reject_reasons(_classified(spark))
    got = sorted((r["snapshot_id"], r["rank"], r["reason_code"], r["count"], r["first_seq"]) for r in reasons.collect())
    assert got == [(1, 1, "bad_price", 2, 2), (1, 2, "no_url", 1, 1), (2, 1, "duplicate", 1, 1), (2, 2, "no_url", 1, 3)]
    assert sorted(r["reason_code"] for r in top_reasons(reasons, 1).collect()) == ["bad_price", "duplicate"]


def test_trend_counts_absent_reasons_as_zero(spark):
    got = {(r["reason_code"], r["snapshot_id"]): tuple(r)[3:] for r in reject_trend(_classified(spark)).collect()}
    assert got == {
        ("bad_price", 1): (2, 0.5, None, None), ("bad_price", 2): (0, 0.0, 2, 0.5),
        ("duplicate", 1): (0, 0.0, None, None), ("duplicate", 2): (1, 0.25, 0, 0.0),
        ("no_url", 1): (1, 0.25, None, None), ("no_url", 2): (1, 0.25, 1, 0.25),
    }


def test_feeds_compare_by_values(spark):
    items = [("old", "a", "1"), ("old", "b", "1"), ("old", "c", "1"), ("new", "a", "1"), ("new", "b", "2"), ("new", "d", "1")]
    df = spark.createDataFrame(items, "feed string, item_id string, price string").withColumns({"snapshot_id": F.lit(1), "outcome": F.lit("written")})
    rest = {c: F.lit(None).cast("map<string,string>" if c == "variant_dict" else "string") for c in FEED_COLUMNS if c not in df.columns}
    row = compare_feeds(df.withColumns(rest), "feed", "old", ["new"]).first()
    assert (row["lost_items"], row["gained_items"], row["changed_items"]) == (1, 1, 1)


def test_settings_problems(spark):
    schema = ("profile string, seller_name string, seller_url string, return_policy string, is_eligible_checkout boolean, "
              "is_eligible_search boolean, seller_privacy_policy string, seller_tos string, min_price string, "
              "target_countries array<string>, store_country string, condition string, age_group string, "
              "oversell_availability string, max_reject_ratio double, shard_count int, output_format string")
    url = "https://seller.example"
    unset = ("unset", "S", url, url) + (None,) * 13
    bad = ("bad", " ", "ftp://x.example", url, True, False, url, None, "-1", ["DEU"], "de", "worn", None, None, 1.5, 65, "xml")
    blanks = ("blanks", "S", url, url, None, None, None, None, None, [" ", None, "at"]) + (None,) * 7
    got = {r["profile"]: r["problems"] for r in check_feed_settings(spark.createDataFrame([unset, bad, blanks], schema)).collect()}
    assert got == {"unset": [], "blanks": [], "bad": [
        "missing:seller_name", "checkout_needs_search", "checkout_needs_tos", "bad_url:seller_url", "bad_min_price",
        "bad_country", "bad_condition", "bad_reject_ratio", "bad_shard_count", "bad_format"]}
