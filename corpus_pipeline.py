"""From raw documents to training sequences: drop unreadable texts, near duplicates,
repeated passages and benchmark items, then pack the rest into sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame. `run` writes each one's
result to the shared folder and hands it to the next, so a lost executor never costs more
than the stage at work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.language_id import drop_unreadable
from feedloom.llm.near_duplicates import one_of_each_group
from feedloom.llm.packing import pack_documents, read_ranks
from feedloom.llm.repeated_text import without_repeats
from feedloom.llm.staging import documents, materialize, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters in their text, without those identified as `und`."""
    return drop_unreadable(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its word shingles."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier one."""
    return without_repeats(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, packed into sequences of 1,024 tokens."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
