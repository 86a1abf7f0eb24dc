"""Checks of settings profiles against the parameter constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.functions.money import is_negative, is_decimal
from feedloom.functions.text import trim_ws
from feedloom.functions.urls import url_problem
from feedloom.schema import AGE_GROUP_VALUES, CONDITION_VALUES, FORMAT_SUFFIX, MAX_SHARDS, OVERSELL_MODES


def _empty(c: Column) -> Column:
    return F.coalesce(trim_ws(c) == "", F.lit(True))


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def check_feed_settings(settings: DataFrame) -> DataFrame:
    """One row per profile with the ordered list of problems (empty when valid).
    A NULL setting means "not set" and takes its default, which is valid."""
    checkout = F.coalesce(F.col("is_eligible_checkout"), F.lit(False))
    search = F.coalesce(F.col("is_eligible_search"), F.lit(True))
    countries = F.filter(
        F.transform(F.coalesce(F.col("target_countries"), F.array(F.lit("US"))), lambda c: F.upper(trim_ws(c))),
        lambda c: F.coalesce(c != "", F.lit(False)),
    )
    store = F.upper(trim_ws(F.coalesce(F.col("store_country"), F.lit("US"))))
    countries_ok = (
        (F.size(countries) > 0)
        & F.forall(countries, lambda c: c.rlike("^[A-Z]{2}$"))
        & F.coalesce(store.rlike("^[A-Z]{2}$"), F.lit(False))
    )
    min_price = F.coalesce(F.col("min_price"), F.lit("0"))
    ratio = F.coalesce(F.col("max_reject_ratio"), F.lit(0.35))
    shards = F.coalesce(F.col("shard_count"), F.lit(1))
    fmt = F.coalesce(F.col("output_format"), F.lit("jsonl.gz"))
    oversell = F.coalesce(F.col("oversell_availability"), F.lit("backorder"))
    checks = [F.when(_empty(F.col(c)), F.lit(f"missing:{c}")) for c in ("seller_name", "seller_url", "return_policy")]
    checks += [
        F.when(checkout & ~search, F.lit("checkout_needs_search")),
        F.when(checkout & _empty(F.col("seller_privacy_policy")), F.lit("checkout_needs_privacy")),
        F.when(checkout & _empty(F.col("seller_tos")), F.lit("checkout_needs_tos")),
    ]
    checks += [
        F.when(url_problem(F.col(c)).isNotNull(), F.lit(f"bad_url:{c}"))
        for c in ("seller_url", "seller_privacy_policy", "seller_tos", "return_policy")
    ]
    checks += [
        F.when(~is_decimal(min_price) | is_negative(min_price), F.lit("bad_min_price")),
        F.when(~countries_ok, F.lit("bad_country")),
        F.when(_given(F.col("condition")) & ~F.col("condition").isin(*CONDITION_VALUES), F.lit("bad_condition")),
        F.when(_given(F.col("age_group")) & ~F.col("age_group").isin(*AGE_GROUP_VALUES), F.lit("bad_age_group")),
        F.when(~oversell.isin(*OVERSELL_MODES), F.lit("bad_oversell")),
        F.when((ratio < 0) | (ratio > 1), F.lit("bad_reject_ratio")),
        F.when((shards < 1) | (shards > MAX_SHARDS), F.lit("bad_shard_count")),
        F.when(~fmt.isin(*FORMAT_SUFFIX), F.lit("bad_format")),
    ]
    return settings.select("profile", F.array_compact(F.array(*checks)).alias("problems"))
