"""Rules that ordinary rows seldom touch, against values worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F
from feedloom.functions.money import money_text
from feedloom.operators.changes import content_digest
from feedloom.operators.mapping import derive_shipping, map_catalog, resolve_prices, screen_variants
from feedloom.sources.exports import read_bulk_export


def test_amounts_beyond_36_digits(spark):
    texts = {"1e36": "1" + "0" * 36 + ".00", "-1e40": "-1" + "0" * 40 + ".00", "9" * 40 + ".995": "1" + "0" * 40 + ".00", "1e2000": None, "NaN": None}
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = {r[0]: r[1] for r in df.select("price", money_text(F.col("price"), F.lit("usd"))).collect()}
    assert got == {t: v and f"{v} USD" for t, v in texts.items()}


def _lines(spark, *lines):
    return read_bulk_export(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string"))
