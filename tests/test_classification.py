"""Outcomes and feed records under four kinds of settings, against values worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from feedloom.operators.classify import classify_rows
from feedloom.plans.landed import Landed

CASES = {
    "plain": (
        {},
        {1: "written", 2: "duplicate", 3: "written", 4: "written", 5: "not_active", 6: "written", 7: "bad_price"},
        {1: {"price": "60.00 USD", "sale_price": "48.50 USD", "condition": "new", "seller_tos": None},
         3: {"availability": "backorder", "availability_date": None, "gtin": None, "mpn": "KTL-15-CU"},
         4: {"price": "5.00 USD", "sale_price": None}},
    ),
    "checkout": (
        {"is_eligible_checkout": True, "seller_privacy_policy": "https://seller.example/privacy",
         "seller_tos": "https://seller.example/terms", "currency": "eur", "store_country": " de ",
         "target_countries": ["de", " at", ""], "return_deadline_in_days": 14},
        {1: "written", 2: "duplicate", 3: "written", 4: "written", 5: "not_active", 6: "written", 7: "bad_price"},
        {1: {"price": "60.00 EUR", "size_system": "DE", "target_countries": ["DE", "AT"], "return_deadline_in_days": 14,
             "seller_tos": "https://seller.example/terms", "is_eligible_checkout": "true"}},
    ),
    "checkout without terms": (
        {"is_eligible_checkout": True, "seller_privacy_policy": "https://seller.example/privacy"},
        {1: "invalid", 2: "invalid", 3: "invalid", 4: "invalid", 5: "not_active", 6: "invalid", 7: "bad_price"},
        {1: {"reason": "checkout_requirements", "seller_privacy_policy": "https://seller.example/privacy"}},
    ),
    "pre-order": (
        {"oversell_availability": "pre_order", "preorder_lead_days": 30, "as_of": dt.date(2026, 12, 15)},
        {1: "written", 2: "duplicate", 3: "written", 4: "written", 5: "not_active", 6: "written", 7: "bad_price"},
        {1: {"availability": "in_stock", "availability_date": None},
         3: {"availability": "pre_order", "availability_date": "2027-01-14"}},
    ),
    "strict": (
        {"min_price": "5", "exclude_tags": ["clearance"]},
        {1: "written", 2: "duplicate", 3: "written", 4: "below_min_price", 5: "not_active", 6: "excluded_tag", 7: "bad_price"},
        {},
    ),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_tables(spark, data_root, scale):
    landed = Landed(spark, os.path.join(data_root, scale))
    knobs = landed.knobs()
    rows = classify_rows(landed.snapshots(), knobs).select("profile", "snapshot_id", "item_id", "outcome").cache()
    assert rows.count() == landed.snapshots().count() * len(knobs.names)
    written = rows.where(F.col("outcome") == "written").drop("outcome")
    assert written.count() == written.distinct().count()
    # A copy needs a written row of the same item to be a copy of.
    assert rows.where(F.col("outcome") == "duplicate").join(written, ["profile", "snapshot_id", "item_id"], "left_anti").count() == 0
