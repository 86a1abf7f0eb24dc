"""Shard placement, feed files in four formats, rejects and state."""

import gzip
import hashlib
import os
import zlib

import pytest
from feedloom.schema import FEED_COLUMNS
from feedloom.schema import FEED_COLUMNS
from feedloom.sources.writers import FLAT_FEED_SCHEMA, csv_options, read_feed


def test_delimited_feed_keeps_line_breaks(spark, tmp_path):
    # Made-up values with line breaks, quotes and separators.
    row = ['A\nB, "c"' if c == "title" else "x" for c in FEED_COLUMNS]
    flat = spark.createDataFrame([row], FLAT_FEED_SCHEMA)
    flat.write.options(**csv_options(",")).csv(f"{tmp_path}/feed")
    back = read_feed(spark, [f"{tmp_path}/feed"], "csv.gz").collect()
    assert [list(r) for r in back] == [row]
