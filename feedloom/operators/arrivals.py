"""Landing completeness: rows that arrived after their snapshot's completion marker."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def completion_times(markers: DataFrame) -> DataFrame:
    """Earliest `complete` marker per snapshot (repeated markers count once)."""
    return markers.filter(F.col("status") == "complete").groupBy("snapshot_id").agg(
        F.min("marked_at").alias("completed_at")
    )


def late_arrivals(snapshots: DataFrame, markers: DataFrame) -> DataFrame:
    """Per snapshot: complete, rows, late_rows (landed after completion), last_landed_at."""
    done = completion_times(markers)
    joined = snapshots.select("snapshot_id", "landed_at").join(done, "snapshot_id", "left")
    return joined.groupBy("snapshot_id").agg(
        F.bool_or(F.col("completed_at").isNotNull()).alias("complete"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("landed_at") > F.col("completed_at"), F.lit(False))).alias("late_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )
