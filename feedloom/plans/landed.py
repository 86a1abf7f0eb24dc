"""Access to the landed tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import FeedSettings, Knobs, read_settings
from feedloom.sources.catalog import read_snapshots
from feedloom.sources.exports import read_bulk_lines


class Landed:
    """Tables of one data folder: variant_snapshots, bulk_lines, page_responses,
    feed_state, state_manifests, feed_settings, snapshot_markers, pages, documents."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def snapshots(self) -> DataFrame:
        return read_snapshots(self.spark, self.path("variant_snapshots"))

    def snapshot(self, snapshot_id: int) -> DataFrame:
        """The rows of one snapshot, dealt out evenly to tasks."""
        return read_snapshots(self.spark, self.path("variant_snapshots"), spread=True).filter(F.col("snapshot_id") == snapshot_id)

    def settings(self, *profiles: str) -> list[FeedSettings]:
        return read_settings(self.spark, self.path("feed_settings"), list(profiles) or None)

    def knobs(self, *profiles: str) -> Knobs:
        return Knobs(self.settings(*profiles))

    def bulk_lines(self) -> DataFrame:
        return read_bulk_lines(self.spark, self.path("bulk_lines"))
