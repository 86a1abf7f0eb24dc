"""Feed settings: one profile per row of the settings table.

A profile's values enter query plans as literals, so Catalyst folds them. When a
query needs several profiles at once, rows are multiplied by a small exploded
profile index and each setting becomes a lookup into a literal array; no join is
needed and rows carry only one int for the profile.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

# Defaults applied when a setting is NULL (not set).
DEFAULTS: dict[str, Any] = {
    "seller_privacy_policy": "",
    "seller_tos": "",
    "is_eligible_search": True,
    "is_eligible_checkout": False,
    "is_ads_eligible": True,
    "min_price": "0",
    "exclude_tags": [],
    "default_brand": "",
    "target_countries": ["US"],
    "store_country": "US",
    "condition": "new",
    "age_group": "",
    "gender": "",
    "warning": "",
    "age_restriction": None,
    "accepts_returns": True,
    "return_deadline_in_days": 30,
    "oversell_availability": "backorder",
    "backorder_restock_days": None,
    "preorder_lead_days": None,
    "prefer_seo_description": True,
    "emit_additional_images": True,
    "max_additional_images": 10,
    "metafields": [],
    "min_rows": 1,
    "max_reject_ratio": 0.35,
    "output_format": "jsonl.gz",
    "shard_count": 1,
    "delta_include_title": False,
    "skip_upload_when_unchanged": False,
}


def _text(v: Any) -> str:
    return "" if v is None else str(v)


def _strip(v: Any) -> str:
    # str.strip() removes the same white-space set as functions.text.WHITESPACE
    return _text(v).strip()


def _positive_int(v: Any) -> int | None:
    return v if isinstance(v, int) and not isinstance(v, bool) and v > 0 else None


def _decimal(v: Any) -> Decimal | None:
    try:
        d = Decimal(_strip(v))
    except (InvalidOperation, ValueError):
        return None
    return d if d.is_finite() else None


@dataclasses.dataclass(frozen=True)
class FeedSettings:
    """Normalised values of one settings profile, as the feed job uses them."""

    profile: str
    seller_name: str
    seller_url: str
    seller_privacy_policy: str | None
    seller_tos: str | None
    return_policy: str
    currency: str
    as_of: dt.date
    is_eligible_search: bool
    is_eligible_checkout: bool
    is_ads_eligible: bool
    min_price: Decimal
    exclude_tags: tuple[str, ...]
    default_brand: str
    target_countries: tuple[str, ...]
    store_country: str
    condition: str | None
    age_group: str | None
    gender: str | None
    warning: str | None
    age_restriction: int | None
    accepts_returns: bool
    return_deadline_in_days: int | None
    oversell_availability: str
    backorder_restock_days: int | None
    preorder_lead_days: int | None
    prefer_seo_description: bool
    emit_additional_images: bool
    max_additional_images: int
    metafields: tuple[str, ...]
    min_rows: int
    max_reject_ratio: float
    output_format: str
    shard_count: int
    delta_include_title: bool
    skip_upload_when_unchanged: bool

    @classmethod
    def from_mapping(cls, raw: dict[str, Any]) -> FeedSettings:
        """Normalise one raw settings row; NULL settings take their defaults."""
        r = {k: (DEFAULTS.get(k) if v is None else v) for k, v in raw.items()}
        for k, v in DEFAULTS.items():
            r.setdefault(k, v)
        metafields = tuple(
            _text(m["feed_column"] if isinstance(m, dict) else m.feed_column) for m in (r["metafields"] or [])
        )
        return cls(
            profile=_text(r.get("profile") or "default"),
            seller_name=_text(r.get("seller_name")),
            seller_url=_text(r.get("seller_url")),
            seller_privacy_policy=_text(r["seller_privacy_policy"]) or None,
            seller_tos=_text(r["seller_tos"]) or None,
            return_policy=_text(r.get("return_policy")),
            currency=_strip(r.get("currency")).upper(),
            as_of=r.get("as_of") or dt.date.today(),
            is_eligible_search=bool(r["is_eligible_search"]),
            is_eligible_checkout=bool(r["is_eligible_checkout"]),
            is_ads_eligible=bool(r["is_ads_eligible"]),
            min_price=_decimal(r["min_price"]) or Decimal(0),
            exclude_tags=tuple(_strip(t).lower() for t in r["exclude_tags"] if _strip(t)),
            default_brand=_strip(r["default_brand"]),
            target_countries=tuple(_strip(c).upper() for c in r["target_countries"] if _strip(c)),
            store_country=_strip(r["store_country"]).upper(),
            condition=_text(r["condition"]) or None,
            age_group=_strip(r["age_group"]) or None,
            gender=_strip(r["gender"]) or None,
            warning=_strip(r["warning"]) or None,
            age_restriction=_positive_int(r["age_restriction"]),
            accepts_returns=bool(r["accepts_returns"]),
            return_deadline_in_days=_positive_int(r["return_deadline_in_days"]),
            oversell_availability=_text(r["oversell_availability"]),
            backorder_restock_days=r["backorder_restock_days"],
            preorder_lead_days=r["preorder_lead_days"],
            prefer_seo_description=bool(r["prefer_seo_description"]),
            emit_additional_images=bool(r["emit_additional_images"]),
            max_additional_images=max(int(r["max_additional_images"]), 0),
            metafields=metafields,
            min_rows=int(r["min_rows"]),
            max_reject_ratio=float(r["max_reject_ratio"]),
            output_format=_text(r["output_format"]),
            shard_count=int(r["shard_count"]),
            delta_include_title=bool(r["delta_include_title"]),
            skip_upload_when_unchanged=bool(r["skip_upload_when_unchanged"]),
        )

    def replace(self, **changes: Any) -> FeedSettings:
        return dataclasses.replace(self, **changes)


# Spark type of each setting as it enters a plan.
KNOB_TYPES: dict[str, T.DataType] = {
    "profile": T.StringType(),
    "seller_name": T.StringType(),
    "seller_url": T.StringType(),
    "seller_privacy_policy": T.StringType(),
    "seller_tos": T.StringType(),
    "return_policy": T.StringType(),
    "currency": T.StringType(),
    "as_of": T.DateType(),
    "is_eligible_search": T.BooleanType(),
    "is_eligible_checkout": T.BooleanType(),
    "is_ads_eligible": T.BooleanType(),
    "min_price": T.DecimalType(38, 18),
    "exclude_tags": T.ArrayType(T.StringType()),
    "default_brand": T.StringType(),
    "target_countries": T.ArrayType(T.StringType()),
    "store_country": T.StringType(),
    "condition": T.StringType(),
    "age_group": T.StringType(),
    "gender": T.StringType(),
    "warning": T.StringType(),
    "age_restriction": T.IntegerType(),
    "accepts_returns": T.BooleanType(),
    "return_deadline_in_days": T.IntegerType(),
    "oversell_availability": T.StringType(),
    "backorder_restock_days": T.IntegerType(),
    "preorder_lead_days": T.IntegerType(),
    "prefer_seo_description": T.BooleanType(),
    "emit_additional_images": T.BooleanType(),
    "max_additional_images": T.IntegerType(),
    "min_rows": T.LongType(),
    "max_reject_ratio": T.DoubleType(),
    "output_format": T.StringType(),
    "shard_count": T.IntegerType(),
    "delta_include_title": T.BooleanType(),
    "skip_upload_when_unchanged": T.BooleanType(),
}


def typed_lit(value: Any, dtype: T.DataType) -> Column:
    """A literal of exactly the given Spark type (typed NULLs included)."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        items = [typed_lit(v, dtype.elementType) for v in value]
        return F.array(*items).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


class Knobs:
    """Settings of one or several profiles as Column expressions.

    `knobs.min_price` is a literal for a single profile. With several profiles it is
    a lookup, by the row's `profile` column, into a literal array, so it works before
    and after any aggregation that keeps `profile`."""

    def __init__(self, settings: FeedSettings | Sequence[FeedSettings]):
        if isinstance(settings, FeedSettings):
            settings = [settings]
        if not settings:
            raise ValueError("at least one settings profile is needed")
        self.settings: tuple[FeedSettings, ...] = tuple(settings)
        self.names = [s.profile for s in self.settings]

    @property
    def multi(self) -> bool:
        return len(self.settings) > 1

    @property
    def metafield_slots(self) -> int:
        return max(len(s.metafields) for s in self.settings)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `profile` column; with several profiles, one row per row and profile."""
        if self.multi:
            return df.withColumn("profile", F.explode(F.array(*[F.lit(n) for n in self.names])))
        return df.withColumn("profile", F.lit(self.names[0]))

    def _pick(self, values: list[Any], dtype: T.DataType) -> Column:
        if len(set(map(repr, values))) == 1:
            return typed_lit(values[0], dtype)
        position = F.array_position(F.array(*[F.lit(n) for n in self.names]), F.col("profile"))
        return F.get(F.array(*[typed_lit(v, dtype) for v in values]), (position - 1).cast("int"))

    def get(self, name: str) -> Column:
        return self._pick([getattr(s, name) for s in self.settings], KNOB_TYPES[name])

    def __getattr__(self, name: str) -> Column:
        if name in KNOB_TYPES:
            return self.get(name)
        raise AttributeError(name)

    def metafield_target(self, slot: int) -> Column:
        """Feed column that metafield slot `slot` (product.mf<slot>) overrides, or NULL."""
        values = [s.metafields[slot] if slot < len(s.metafields) else None for s in self.settings]
        return self._pick(values, T.StringType())

    def metafield_columns(self) -> set[str]:
        return {c for s in self.settings for c in s.metafields}


def read_settings(
    spark: SparkSession, source: str | DataFrame, profiles: Iterable[str] | None = None
) -> list[FeedSettings]:
    """Load settings profiles from a settings table (path or DataFrame), in the order asked."""
    df = spark.read.parquet(source) if isinstance(source, str) else source
    wanted = list(profiles) if profiles is not None else None
    if wanted is not None:
        df = df.filter(F.col("profile").isin(wanted))
    by_name = {r["profile"]: FeedSettings.from_mapping(r.asDict(recursive=True)) for r in df.collect()}
    if wanted is None:
        return [by_name[k] for k in sorted(by_name)]
    missing = [p for p in wanted if p not in by_name]
    if missing:
        raise KeyError(f"unknown settings profiles: {missing}")
    return [by_name[p] for p in wanted]
