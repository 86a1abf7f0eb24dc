"""Jobs that build on what earlier runs left: saved states, published shards, landed pages."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from feedloom.operators.changes import diff_states, explain_delistings, history_diff, snapshot_state, state_periods
from feedloom.operators.mapping import choose_descriptions, map_catalog
from feedloom.operators.quality import RAW_IDS, field_coverage
from feedloom.schema import STATE_FIELDS
from feedloom.sources.exports import read_bulk_files
from feedloom.sources.staging import scratch_path
from feedloom.sources.state import read_state, write_state


def test_saved_state_is_compared_where_it_lies(spark):
    state = spark.range(300).select(F.col("id").cast("string").alias("item_id"), *[F.lit("x").alias(c) for c in STATE_FIELDS])
    folder = scratch_path(spark, "state")
    write_state(state, folder, 1, "d")
    new = state.withColumn("price", F.when(F.col("item_id") != "7", F.col("price")).otherwise("y"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    kept = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        diff = diff_states(read_state(spark, folder), new)
        plan = diff._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert [r["item_id"] for r in diff.where("price_changed").collect()] == ["7"]
    finally:
        spark.conf.set(threshold, kept)


@pytest.mark.parametrize("split", ["128m", "700"])
def test_export_lines_are_numbered_whatever_the_splits(spark, tmp_path, split):
    rng = random.Random(2)
    expected = {(f"{name}.jsonl", n): "é" * rng.choice([0, 1, 40]) + str(n) for name in "ab" for n in range(1, 201)}
    expected["a.jsonl", 5] = ""
    for name in "ab":
        text = "\n".join(v for (f, _), v in expected.items() if f[0] == name)
        (tmp_path / f"{name}.jsonl").write_text(text + "\n", encoding="utf-8")
    option, kept = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(option, split)
    try:
        assert {(r["file_name"], r["line_no"]): r["line"] for r in read_bulk_files(spark, str(tmp_path)).collect()} == expected
    finally:
        spark.conf.set(option, kept)


def test_periods_end_with_changes_removals_and_gaps(spark):
    shown = [(1, "a", "1"), (2, "a", "1"), (3, "a", "2"), (4, "a", "2"), (1, "b", "1"), (4, "b", "1"), (2, "c", "1")]
    states = spark.createDataFrame([(s, i, p, p, "", "t", "g") for s, i, p in shown], "snapshot_id long, item_id string, " + ", ".join(f"{c} string" for c in STATE_FIELDS))
    got = sorted((r["item_id"], r["valid_from"], r["valid_to"], r["ended_by"]) for r in state_periods(states, spark.range(1, 5).toDF("snapshot_id")).collect())
    assert got == [("a", 1, 3, "changed"), ("a", 3, None, None), ("b", 1, 2, "removed"), ("b", 4, None, None), ("c", 2, 3, "removed")]
