"""State diff, delta nesting and batching, digests, positions."""

import hashlib
import json

from pyspark.sql import functions as F

from feedloom.operators import changes as C
from feedloom.operators.ordering import positions

STATE = "item_id string, availability string, price string, sale_price string, title string, group_id string"


def state(spark, rows):
    return spark.createDataFrame(rows, STATE)


def test_diff_scenario(spark):
    old = state(spark, [("a", "in_stock", "1.00 USD", "", "A", "p"), ("b", "in_stock", "2.00 USD", "", "B", "p")])
    new = state(spark, [("a", "out_of_stock", "1.00 USD", "", "A", "q"), ("c", "in_stock", "3.00 USD", "", "C", "p")])
    got = {r["item_id"]: r for r in C.diff_states(old, new).collect()}
    assert got["c"]["added"] and not got["c"]["removed"]
    assert got["b"]["removed"] and got["b"]["old_group_id"] == "p"
    assert got["a"]["stock_changed"] and not got["a"]["price_changed"] and not got["a"]["title_changed"]
    assert not C.changed_items(C.diff_states(new, new)).count()


def test_group_change_alone_is_no_change(spark):
    old = state(spark, [("a", "in_stock", "1.00 USD", "", "A", "p")])
    new = state(spark, [("a", "in_stock", "1.00 USD", "", "A", "q")])
    assert C.changed_items(C.diff_states(old, new)).count() == 0


def test_history_first_snapshot_uses_baseline(spark):
    base = state(spark, [("a", "in_stock", "1.00 USD", "", "A", "p")])
    states = spark.createDataFrame(
        [(1, "a", "in_stock", "1.00 USD", "", "A", "p"), (2, "a", "out_of_stock", "1.00 USD", "", "A", "p")],
        "snapshot_id long, " + STATE,
    )
    ids = spark.createDataFrame([(1,), (2,), (3,)], "snapshot_id long")
    d = C.history_diff(states, ids, base)
    summary = {r["snapshot_id"]: r for r in C.summarize_changes(d, ids).collect()}
    assert summary[1]["added"] == 0 and not summary[1]["first_run"]
    assert summary[2]["stock_changed"] == 1
    assert summary[3]["removed"] == 1
    empty = C.history_diff(states, ids, base.limit(0))
    assert {r["snapshot_id"]: r["first_run"] for r in C.summarize_changes(empty, ids).collect()}[1] is True


def test_delta_scenario(spark):
    new = state(spark, [
        ("v1", "in_stock", "", "", "T1", "p1"), ("v2", "out_of_stock", "", "", "T2", "p1"),
        ("v3", "backorder", "", "", "", "p2"), ("v4", "unknown", "", "", "T4", "p3"), ("v5", "in_stock", "", "", "T5", ""),
    ])
    targets = spark.createDataFrame([("v1",), ("v1",), ("v2",), ("v3",), ("v4",), ("v5",), ("v9",)], "item_id string")
    rows = C.lookup_delta_rows(targets, new, keys=())
    products = {r["id"]: r for r in C.build_delta(rows, True, keys=()).collect()}
    assert set(products) == {"p1", "p2"}
    assert [v["id"] for v in products["p1"]["variants"]] == ["v1", "v2"]
    v3 = products["p2"]["variants"][0]
    assert v3["availability"]["available"] is True and v3["availability"]["status"] == "backorder"
    assert v3["title"] is None and products["p1"]["variants"][0]["title"] == "T1"


def test_batches_of_500_with_stable_keys(spark):
    rows = [(f"g{i:04d}", f"{i:04d}", "in_stock", "Title é") for i in range(501)]
    df = spark.createDataFrame(rows, "group_id string, item_id string, availability string, title string")
    df = df.withColumn("snapshot_id", F.lit(1))
    numbers = C.number_products(df)
    batches = C.batch_delta(df, numbers).orderBy("batch_no").collect()
    assert [(b["batch_no"], b["product_count"], b["variant_count"]) for b in batches] == [(0, 500, 500), (1, 1, 1)]
    payload = json.loads(batches[1]["payload"])
    assert payload == {"products": [{"id": "g0500", "variants": [
        {"availability": {"available": True, "status": "in_stock"}, "id": "0500"}]}]}
    assert batches[1]["idempotency_key"] == hashlib.sha256(batches[1]["payload"].encode()).hexdigest()[:32]
    again = C.batch_delta(df.repartition(7), C.number_products(df.repartition(7))).orderBy("batch_no").collect()
    assert [b["idempotency_key"] for b in again] == [b["idempotency_key"] for b in batches]
    flat = C.delta_variant_rows(df, numbers)
    assert "collect_list" not in flat._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["item_id"], r["batch_no"]) for r in flat.collect()) == [(f"{i:04d}", i // 500) for i in range(501)]


def test_digest_ignores_order_and_partitioning(spark):
    from feedloom.schema import FEED_COLUMNS

    cols = ", ".join(f"{c} string" for c in ("snapshot_id", *FEED_COLUMNS))
    base = [tuple(["1"] + [f"{c}-{i}" for c in FEED_COLUMNS]) for i in range(50)]
    df = spark.createDataFrame(base, cols)
    d1 = C.content_digest(df).collect()[0]["digest"]
    d2 = C.content_digest(spark.createDataFrame(list(reversed(base)), cols).repartition(5)).collect()[0]["digest"]
    changed = base[:-1] + [tuple(["1"] + ["x"] * len(FEED_COLUMNS))]
    d3 = C.content_digest(spark.createDataFrame(changed, cols)).collect()[0]["digest"]
    d4 = C.content_digest(spark.createDataFrame(base[:-1], cols)).collect()[0]["digest"]
    assert d1 == d2 and len({d1, d3, d4}) == 3 and len(d1) == 64


def test_positions_cross_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 10007).alias("k"))
    got = positions(df, ["g"], F.col("k"), partitions=6)
    for g, in [(0,), (1,), (2,)]:
        rows = got.filter(F.col("g") == g).orderBy("k").select("pos").collect()
        assert [r["pos"] for r in rows] == list(range(len(rows)))
