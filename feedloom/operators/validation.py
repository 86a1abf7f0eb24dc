"""Feed-record validation: every problem of a row, in a fixed rule order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.functions.ids import gtin_valid
from feedloom.functions.money import is_positive, parse_amount
from feedloom.functions.text import trim_ws
from feedloom.functions.urls import plain_urls, url_problem
from feedloom.schema import (
    AGE_GROUP_VALUES, AVAILABILITY_VALUES, CONDITION_VALUES, MAX_LENGTHS, REQUIRED_FIELDS,
)

PRICE_PATTERN = r"^[0-9]+\.[0-9]{2} [A-Z]{3}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
URL_FIELDS = ("url", "image_url", "seller_url", "return_policy", "seller_privacy_policy", "seller_tos")


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType.typeName()
    if dtype == "array":
        return c.isNull() | (F.size(c) == 0)
    if dtype in ("string",):
        return c.isNull() | (c == "")
    return c.isNull()


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _codes(found: list[Column]) -> Column:
    """The codes that are not NULL, in order. Joined text is split only where there are any: a
    filter over an array would make Spark interpret every rule."""
    text = F.concat_ws("\n", *found)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n"))


def problems(df: DataFrame, sound: Sequence[str] = ()) -> Column:
    """The ordered list of problem codes of a feed row (empty array when valid). Columns in
    `sound` are known to be given and within their limits, so they are not read."""
    single: list[Column] = []
    for name in (c for c in REQUIRED_FIELDS if c not in sound):
        single.append(F.when(_missing(df, name), F.lit(f"missing:{name}")))
    availability = F.col("availability")
    single.append(F.when(~F.coalesce(availability.isin(*AVAILABILITY_VALUES), F.lit(False)), F.lit("bad_availability")))
    single.append(
        F.when(F.coalesce(availability == "pre_order", F.lit(False)) & ~_given(F.col("availability_date")), F.lit("preorder_no_date"))
    )
    date = F.col("availability_date")
    single.append(F.when(_given(date) & ~date.rlike(DATE_PATTERN), F.lit("bad_date")))
    price = F.coalesce(F.col("price"), F.lit(""))
    single.append(F.when(~price.rlike(PRICE_PATTERN), F.lit("bad_price")))

    sale = F.col("sale_price")
    sale_parts, price_parts = F.split(sale, " "), F.split(price, " ")
    sale_amt = parse_amount(F.get(sale_parts, 0))
    two = F.size(price_parts) == 2
    list_amt = F.when(two, parse_amount(F.get(price_parts, 0)))
    list_cur = F.when(two, F.get(price_parts, 1)).otherwise(F.lit(""))
    sale_bad = (
        F.when(sale_amt.isNull() | ~sale.rlike(PRICE_PATTERN), F.lit(True))
        .when(F.coalesce(sale_amt > list_amt, F.lit(False)), F.lit(True))
        .when(F.get(sale_parts, 1) != list_cur, F.lit(True))
        .when(~is_positive(F.get(sale_parts, 0)), F.lit(True))
        .otherwise(F.lit(False))
    )
    single.append(F.when(_given(sale) & sale_bad, F.lit("bad_sale_price")))

    checkout = F.coalesce(F.col("is_eligible_checkout") == "true", F.lit(False))
    single.append(F.when(checkout & ~F.coalesce(F.col("is_eligible_search") == "true", F.lit(False)), F.lit("checkout_requirements")))
    for name in ("seller_privacy_policy", "seller_tos"):
        single.append(F.when(checkout & ~_given(F.col(name)), F.lit("checkout_requirements")))
    for name in URL_FIELDS:
        if name in df.columns:
            single.append(F.when(url_problem(F.col(name)).isNotNull(), F.lit(f"bad_url:{name}")))

    images = F.coalesce(F.col("additional_image_urls"), F.lit(""))
    plain = (images == "") | plain_urls(images)
    bad = F.transform(F.filter(F.split(images, ","), lambda u: url_problem(trim_ws(u)).isNotNull()), lambda u: F.lit("bad_additional_image"))
    bad_extras = F.when(~plain, F.array_join(bad, "\n"))

    tail: list[Column] = []
    for name, limit in MAX_LENGTHS.items():
        if name not in sound:
            tail.append(F.when(F.length(F.col(name)) > limit, F.lit(f"too_long:{name}")))
    gtin = F.col("gtin")
    tail.append(F.when(_given(gtin) & ~gtin_valid(gtin), F.lit("bad_gtin")))
    tail.append(F.when(_given(F.col("age_group")) & ~F.col("age_group").isin(*AGE_GROUP_VALUES), F.lit("bad_age_group")))
    tail.append(F.when(_given(F.col("condition")) & ~F.col("condition").isin(*CONDITION_VALUES), F.lit("bad_condition")))
    return _codes([*single, F.nullif(bad_extras, F.lit("")), *tail])


def validate_feed(df: DataFrame) -> DataFrame:
    """Add `problems` to any frame carrying the feed columns."""
    return df.withColumn("problems", problems(df))
