"""Positions in arrival or key order within large groups, without a window that
puts a whole group into one task.

Rows are range-partitioned on (group, order) and sorted within partitions, so a
group may span several tasks but its rows stay contiguous and ordered. A small
table of per-(partition, group) counts, with running totals over it, gives each
slice its offset. The per-row work stays in parallel; only one row per partition
and group is ranked centrally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedloom.sources.staging import materialize

_LOW_BITS = (1 << 33) - 1


def positions(df: DataFrame, group: Sequence[str], order: Column, out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add `out`: the 0-based position of each row within its group by `order`
    (order values must be unique within a group)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_okey", order)
    ranged = keyed.repartitionByRange(n, *[F.col(g) for g in group], F.col("_okey")).sortWithinPartitions(*group, "_okey")
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    slices = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(offsets.select("_part", *group, "_offset", "_first"), ["_part", *group])
    result = joined.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
    return result.drop("_okey", "_mid", "_part", "_offset", "_first")
