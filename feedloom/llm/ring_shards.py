"""Shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring has 65,536 cells. Every shard owns many virtual nodes; a cell belongs to the
next virtual node clockwise. No shard takes more than its bound: keys beyond it go on
clockwise to the next shard with room. With no slack the bounds add up to the number
of rows, so shard sizes differ by one row at most.

Only counts per cell meet in one place (65,536 numbers, whatever the input); rows are
ranked within their cell. Everything else is DataFrame operations."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.llm.staging import documents

CELLS = 1 << 16
PLAN = "cell int, low long, high long, shard int, slot long"


def virtual_nodes(spark: SparkSession, shards: int, replicas: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    node = F.shiftrightunsigned(F.xxhash64(F.col("id") % shards, F.lit("node"), F.floor(F.col("id") / shards)), 48)
    nodes = spark.range(shards * replicas).select(node.alias("cell"), (F.col("id") % shards).alias("shard"))
    return sorted((r.cell, r.shard) for r in nodes.collect())


def share_out(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard: (cell, low, high, shard, first slot).

    Cells first fill the shard they belong to, in ring order; what it can't take moves
    clockwise from node to node until a shard has room."""
    plan, moving, taken, at = [], [], [0] * len(room), 0

    def take(cell: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - taken[shard])
        if n:
            plan.append((cell, low, low + n, shard, taken[shard]))
            taken[shard] += n
        return low + n

    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        home = at % len(nodes)
        low = take(cell, 0, counts[cell], nodes[home][1])
        if low < counts[cell]:
            moving.append((cell, low, counts[cell], home))
    for cell, low, high, node in moving:
        while low < high:
            node = (node + 1) % len(nodes)
            low = take(cell, low, high, nodes[node][1])
    return plan


def place_on_ring(keys: DataFrame, shards: int = 16, replicas: int = 128, slack: float = 0.0) -> DataFrame:
    """Add `shard` and `slot` (gapless from 0 in each shard) to rows of key columns.

    All columns make up the key. Nulls are ordinary values; repeated rows are numbered
    and spread over the ring like others. `slack` allows shards that share of rows above
    the mean, for fewer moves when shards are added. An empty table gives no rows."""
    spark, names = keys.sparkSession, keys.columns
    copies = keys.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.select(*names, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    point = F.xxhash64(*names, "_copy")
    rows = rows.withColumn("_point", point).withColumn("_cell", F.shiftrightunsigned("_point", 48).cast("int"))
    counts = {r[0]: r[1] for r in rows.groupBy("_cell").count().collect()}
    total = sum(counts.values())
    room = [math.ceil(total * (1 + slack) / shards)] * shards
    if not slack:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    plan = spark.createDataFrame(share_out(defaultdict(int, counts), virtual_nodes(spark, shards, replicas), room), PLAN)
    within = Window.partitionBy("_cell").orderBy("_point", *names, "_copy")
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1)
    # The plan has one row for each cell and overflow, so it never outgrows a broadcast.
    placed = ranked.join(F.broadcast(plan), (F.col("_cell") == plan.cell) & (F.col("_rank") >= plan.low) & (F.col("_rank") < plan.high))
    return placed.select(*names, plan.shard, (plan.slot + F.col("_rank") - plan.low).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to 16 shards whose row counts differ by one at most."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    keys = documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = place_on_ring(keys)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
