"""Catalog conformance and the bulk and paged export readers."""

import json

import pytest
from feedloom.sources.catalog import attach_products, conform_catalog


def test_conform_rejects_missing_core_field(spark):
    df = spark.createDataFrame([(1, 1, "x")], "seq long, snapshot_id long, title string")
    with pytest.raises(ValueError):
        conform_catalog(df)


def test_attach_products(spark):
    variants = spark.createDataFrame([(1, 1, "gid://store/ProductVariant/5", "p1"), (2, 1, "gid://store/ProductVariant/6", "p9")],
                                     "seq long, snapshot_id long, id string, product_id string")
    products = spark.createDataFrame([("p1", "Title", "ACTIVE")], "id string, title string, status string")
    got = {r["seq"]: r["product"] for r in attach_products(variants, products).collect()}
    assert got[1]["title"] == "Title" and got[2] is None
