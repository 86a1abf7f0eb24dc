"""Jobs over several sources, profiles and products, on rows with known outcomes."""

import os

import pytest
from pyspark.sql import functions as F
from feedloom.operators.changes import compare_feeds
from feedloom.operators.quality import RAW_IDS, count_outcomes, limit_accepted, product_fix_list, reject_reasons, sample_rejects, summarize_run
from feedloom.plans import run_queries as rq
from feedloom.sources.staging import drop_staged, materialize


@pytest.mark.parametrize("n", [1, 2, 700, 2999, 3000, 4000])
def test_row_limit_finds_the_nth_written_row(spark, n):
    # Row numbers with wide gaps, many in one narrow span, and a number that 1,500 rows share.
    seqs = [10**12, *range(1000), *([5000] * 1500), *range(10**6, 10**6 + 499)]
    rows = spark.createDataFrame([(1, "default", s, i, "written" if i != 3 else "invalid") for i, s in enumerate(seqs)] + [(2, "default", 1, 0, "written")],
                                 "snapshot_id long, profile string, seq long, _rid long, outcome string")
    got = sorted((r["seq"], r["_rid"]) for r in limit_accepted(rows, n).where("snapshot_id = 1").collect())
    ordered = sorted((s, i) for i, s in enumerate(seqs))
    written = [x for x in ordered if x[1] != 3]
    assert got == (ordered if n > len(written) else [x for x in ordered if x <= written[n - 1]])


def test_reports_agree_with_each_other(spark, small):
    report = {r["snapshot_id"]: r for r in rq.run_report(spark, small).collect()}
    changes = {r["snapshot_id"]: r for r in rq.summarize_changes(spark, small).collect()}
    for day, r in report.items():
        assert r["rows"] == r["written"] + r["skipped"] + r["invalid"] + r["duplicate"]
        assert changes[day]["first_run"] or r["added"] == changes[day]["added"]
    history = rq.item_change_history(spark, small)
    last = max(report)
    assert history.filter(F.col("present_in_last")).count() == report[last]["written"]
    decisions = rq.skip_unchanged_publish(spark, small).collect()
    assert {r["snapshot_id"] for r in decisions} == set(report) and all(r["guard_passed"] or not r["published"] for r in decisions)


def test_staged_tables_can_be_dropped(spark):
    path = materialize(spark.range(3), "short-lived").inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path) and drop_staged(spark) > 0
    assert not os.path.exists(path) and drop_staged(spark) == 0
