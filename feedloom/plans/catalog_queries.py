"""Named queries over a data folder: column-cleaning jobs, mapping and validation.

Each function takes (spark, data_folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.functions.html import html_to_text
from feedloom.functions.ids import clean_gtin, extract_id
from feedloom.functions.money import money_text
from feedloom.functions.secrets import redact
from feedloom.functions.text import clamp, trim_ws
from feedloom.functions.urls import add_variant_url, mask_domain, url_problem
from feedloom.operators import mapping as M
from feedloom.operators.classify import ITEM, classify_rows
from feedloom.operators.shards import flatten_feed
from feedloom.operators.validation import validate_feed
from feedloom.plans.landed import Landed
from feedloom.schema import FEED_COLUMNS

ROW = ("seq", "snapshot_id")


def normalize_money(spark: SparkSession, folder: str) -> DataFrame:
    """Price and compare-at price of every landed row as 'amount USD' text."""
    df = Landed(spark, folder).snapshots()
    cur = F.lit("usd")
    return df.select(*ROW, money_text(F.col("price"), cur).alias("price_money"),
                     money_text(F.col("compareAtPrice"), cur).alias("compare_at_money"))


def html_to_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of each product's HTML description per snapshot (from the product's
    lowest-seq row). Aggregating first means the HTML work runs once per product."""
    df = Landed(spark, folder).snapshots().filter(F.col("product")["id"].isNotNull())
    firsts = df.groupBy("snapshot_id", F.col("product")["id"].alias("product_id")).agg(
        F.min_by(F.col("product")["descriptionHtml"], F.col("seq")).alias("html")
    )
    return firsts.select("snapshot_id", "product_id", html_to_text(F.col("html")).alias("text"))


def clamp_text(spark: SparkSession, folder: str) -> DataFrame:
    """Product title (150), vendor (70) and SKU (70) clamped with an ellipsis."""
    df = Landed(spark, folder).snapshots()
    return df.select(*ROW, clamp(F.col("product")["title"], 150).alias("title"), clamp(F.col("product")["vendor"], 70).alias("vendor"),
                     clamp(F.col("sku"), 70).alias("sku"))


def extract_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric ids of the variant and product global ids."""
    df = Landed(spark, folder).snapshots()
    return df.select(*ROW, extract_id(F.col("id")).alias("variant_num"), extract_id(F.col("product")["id"]).alias("product_num"))


def clean_gtins(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes cleaned into valid GTINs, else NULL."""
    df = Landed(spark, folder).snapshots()
    return df.select(*ROW, clean_gtin(F.col("barcode")).alias("gtin"))


def audit_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Problem code of the store URL, variant image URL and featured image URL."""
    df = Landed(spark, folder).snapshots()
    return df.select(
        *ROW,
        url_problem(F.col("product")["onlineStoreUrl"]).alias("store_url_problem"),
        url_problem(F.col("image.url")).alias("image_url_problem"),
        url_problem(F.col("product")["featuredMedia"]["preview"]["image"]["url"]).alias("featured_url_problem"),
    )


def add_variant_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Store URL with the variant parameter added."""
    df = Landed(spark, folder).snapshots()
    return df.select(*ROW, add_variant_url(trim_ws(F.col("product")["onlineStoreUrl"]), extract_id(F.col("id"))).alias("url"))


def redact_secrets(spark: SparkSession, folder: str, literals: tuple[str, ...] = ()) -> DataFrame:
    """Document text with credentials replaced by ***."""
    df = Landed(spark, folder).table("documents")
    return df.select("doc_id", redact(F.col("text"), literals).alias("text"))


def mask_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Page URLs reduced to a masked host name."""
    df = Landed(spark, folder).table("pages")
    return df.select("page_id", mask_domain(F.col("url")).alias("masked"))


def screen_variants(spark: SparkSession, folder: str) -> DataFrame:
    """First failed skip rule of every landed row (default profile)."""
    t = Landed(spark, folder)
    return M.screen_variants(t.snapshots(), t.knobs("default")).select(*ROW, "skip_code")


def resolve_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Feed price and sale price of every landed row (default profile)."""
    t = Landed(spark, folder)
    return M.resolve_prices(t.snapshots(), t.knobs("default")).select(*ROW, "price", "sale_price")


def derive_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Availability and date of every landed row under every settings profile."""
    t = Landed(spark, folder)
    k = t.knobs()
    df = k.attach(t.snapshots())
    return M.derive_availability(df, k).select(*ROW, "profile", "availability", "availability_date")


def select_images(spark: SparkSession, folder: str) -> DataFrame:
    """Main and extra images of every landed row (default profile)."""
    t = Landed(spark, folder)
    return M.select_images(t.snapshots(), t.knobs("default")).select(*ROW, "image_url", "additional_image_urls")


def compose_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Feed title, group title and has-variations flag of every landed row."""
    t = Landed(spark, folder)
    return M.compose_titles(t.snapshots()).select(*ROW, "title", "item_group_title", "listing_has_variations")


def choose_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed description of every landed row (default profile)."""
    t = Landed(spark, folder)
    return M.choose_descriptions(t.snapshots(), t.knobs("default")).select(*ROW, "description")


def pivot_options(spark: SparkSession, folder: str) -> DataFrame:
    """variant_dict and the color, size, material and size_system columns."""
    t = Landed(spark, folder)
    return M.pivot_options(t.snapshots(), t.knobs("default")).select(
        *ROW, "variant_dict", "color", "size", "material", "size_system"
    )


def resolve_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """item_id, group_id, gtin and mpn of every landed row."""
    t = Landed(spark, folder)
    return M.resolve_identifiers(t.snapshots()).select(*ROW, "item_id", "group_id", "gtin", "mpn")


def resolve_brand_category(spark: SparkSession, folder: str) -> DataFrame:
    """Brand and product category under the default and preorder profiles."""
    t = Landed(spark, folder)
    k = t.knobs("default", "preorder")
    df = k.attach(t.snapshots())
    return M.resolve_brand_category(df, k).select(*ROW, "profile", "brand", "product_category")


def derive_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, weight unit and digital flag of every landed row."""
    t = Landed(spark, folder)
    return M.derive_shipping(t.snapshots()).select(*ROW, "weight", "item_weight_unit", "is_digital")


SELLER_COLUMNS = (
    "is_eligible_search", "is_eligible_checkout", "is_ads_eligible", "seller_name", "seller_url",
    "seller_privacy_policy", "seller_tos", "accepts_returns", "return_deadline_in_days", "return_policy",
    "condition", "age_group", "gender", "warning", "age_restriction", "target_countries", "store_country",
)


def add_seller_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Settings-derived constant columns of every landed row under every profile."""
    t = Landed(spark, folder)
    k = t.knobs()
    df = k.attach(t.snapshots())
    return M.add_seller_fields(df, k).select(*ROW, "profile", *SELLER_COLUMNS)


def map_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The 44-column feed record of every row that passes screening (default profile)."""
    t = Landed(spark, folder)
    return M.map_catalog(t.snapshots(), t.knobs("default")).drop("profile")


def apply_metafields(spark: SparkSession, folder: str) -> DataFrame:
    """gtin, mpn, review_count and star_rating after metafield overrides."""
    return map_catalog(spark, folder).select(*ROW, "gtin", "mpn", "review_count", "star_rating")


def validate_feed_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered problem codes of every mapped row (default profile)."""
    return validate_feed(map_catalog(spark, folder)).select(*ROW, "problems")


def classified(spark: SparkSession, folder: str, *values: str) -> DataFrame:
    """Classified rows under the default profile, with the feed columns named in `values`."""
    t = Landed(spark, folder)
    return classify_rows(t.snapshots(), t.knobs("default"), values=values)


def classify_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and reason of every landed row (default profile)."""
    return classified(spark, folder).select(*ROW, F.col(ITEM).alias("item_id"), "outcome", "reason_code", "reason")


def catalog_publishability(spark: SparkSession, folder: str) -> DataFrame:
    """Which variants of each snapshot can be published, at what price and availability."""
    values = ("item_id", "group_id", "price", "sale_price", "availability")
    return classified(spark, folder, *values).filter(F.col("outcome") == "written").select("snapshot_id", *values)


def flatten_feed_query(spark: SparkSession, folder: str) -> DataFrame:
    """Written feed rows of every snapshot in all-string form."""
    written = classified(spark, folder, *FEED_COLUMNS).filter(F.col("outcome") == "written")
    return flatten_feed(written, keep=("snapshot_id",))


def dedupe_items(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows with whether each is the first of its item id in its snapshot."""
    c = classified(spark, folder).filter(F.col("outcome").isin("written", "duplicate"))
    return c.select(*ROW, F.col(ITEM).alias("item_id"), (F.col("outcome") == "written").alias("is_first"))


# Reference SQL (DuckDB, tables registered as views under their names).
EXTRACT_IDS_SQL = r"""
SELECT seq, snapshot_id,
  CASE WHEN regexp_matches(coalesce(id, ''), '(?s)/([0-9]+)([?#].*)?$')
       THEN regexp_extract(coalesce(id, ''), '(?s)/([0-9]+)([?#].*)?$', 1)
       WHEN regexp_matches(string_split(coalesce(id, ''), '/')[-1], '^[0-9]+$')
       THEN string_split(coalesce(id, ''), '/')[-1] ELSE '' END AS variant_num,
  CASE WHEN regexp_matches(coalesce(product.id, ''), '(?s)/([0-9]+)([?#].*)?$')
       THEN regexp_extract(coalesce(product.id, ''), '(?s)/([0-9]+)([?#].*)?$', 1)
       WHEN regexp_matches(string_split(coalesce(product.id, ''), '/')[-1], '^[0-9]+$')
       THEN string_split(coalesce(product.id, ''), '/')[-1] ELSE '' END AS product_num
FROM variant_snapshots
"""

MASK_DOMAINS_SQL = r"""
WITH h AS (
  SELECT page_id, url,
    CASE WHEN position('://' IN url) > 0 THEN regexp_extract(url, '://([^/?#]*)', 1) ELSE url END AS host
  FROM pages
), p AS (
  SELECT page_id, url,
    CASE WHEN position('.' IN host) > 0 THEN substr(host, 1, position('.' IN host) - 1) ELSE host END AS head,
    CASE WHEN position('.' IN host) > 0 THEN substr(host, position('.' IN host) + 1) ELSE '' END AS tail
  FROM h
)
SELECT page_id,
  CASE WHEN url IS NULL THEN NULL ELSE
    (CASE WHEN length(head) <= 4 THEN substr(head, 1, 1) || '***'
          ELSE substr(head, 1, 2) || '***' || substr(head, length(head) - 1, 2) END)
    || (CASE WHEN tail <> '' THEN '.' || tail ELSE '' END) END AS masked
FROM p
"""
