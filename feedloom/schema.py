"""Schemas and fixed vocabularies of the catalog and the feed record."""

from __future__ import annotations

from pyspark.sql import types as T

# Nested catalog variant as the store's export delivers it.
IMAGE = T.StructType([T.StructField("url", T.StringType()), T.StructField("altText", T.StringType())])
OPTION = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
WEIGHT = T.StructType([T.StructField("unit", T.StringType()), T.StructField("value", T.DoubleType())])
INVENTORY_ITEM = T.StructType(
    [
        T.StructField("requiresShipping", T.BooleanType()),
        T.StructField("measurement", T.StructType([T.StructField("weight", WEIGHT)])),
    ]
)
PREVIEW_IMAGE = T.StructType(
    [T.StructField("preview", T.StructType([T.StructField("image", T.StructType([T.StructField("url", T.StringType())]))]))]
)
METAFIELD = T.StructType([T.StructField("value", T.StringType())])

# How many positional metafield slots (mf0, mf1, ...) the catalog schema carries.
METAFIELD_SLOTS = 3

PRODUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("handle", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("descriptionHtml", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("productType", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("onlineStoreUrl", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("variantsCount", T.StructType([T.StructField("count", T.LongType())])),
        T.StructField("category", T.StructType([T.StructField("fullName", T.StringType())])),
        T.StructField("seo", T.StructType([T.StructField("description", T.StringType())])),
        T.StructField("featuredMedia", PREVIEW_IMAGE),
        T.StructField("media", T.StructType([T.StructField("nodes", T.ArrayType(PREVIEW_IMAGE))])),
    ]
    + [T.StructField(f"mf{i}", METAFIELD) for i in range(METAFIELD_SLOTS)]
)

VARIANT_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("compareAtPrice", T.StringType()),
    T.StructField("availableForSale", T.BooleanType()),
    T.StructField("selectedOptions", T.ArrayType(OPTION)),
    T.StructField("image", IMAGE),
    T.StructField("inventoryQuantity", T.LongType()),
    T.StructField("inventoryPolicy", T.StringType()),
    T.StructField("inventoryItem", INVENTORY_ITEM),
    T.StructField("product", PRODUCT),
]
VARIANT = T.StructType(VARIANT_FIELDS)

# A landed snapshot row: arrival order, snapshot day, landing time, then the variant.
SNAPSHOT_ROW = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + VARIANT_FIELDS
)

# Core variant fields every source must deliver; the rest are optional groups.
CORE_VARIANT_FIELDS = ("id", "title", "sku", "barcode", "price", "compareAtPrice", "availableForSale", "selectedOptions")
CORE_PRODUCT_FIELDS = ("id", "handle", "title", "descriptionHtml", "vendor", "productType", "status", "onlineStoreUrl", "tags")

# The feed record: 44 columns in output order.
FEED_COLUMNS = (
    "is_eligible_search", "is_eligible_checkout", "is_ads_eligible",
    "item_id", "gtin", "mpn", "title", "description", "url",
    "brand", "condition", "product_category", "material",
    "weight", "item_weight_unit", "age_group", "gender",
    "image_url", "additional_image_urls",
    "price", "sale_price",
    "availability", "availability_date",
    "group_id", "listing_has_variations", "variant_dict",
    "item_group_title", "color", "size", "size_system",
    "is_digital",
    "seller_name", "seller_url", "seller_privacy_policy", "seller_tos",
    "accepts_returns", "return_deadline_in_days", "return_policy",
    "review_count", "star_rating",
    "age_restriction", "warning",
    "target_countries", "store_country",
)

# Columns that are not plain strings in the typed feed record.
FEED_NON_STRING = {
    "variant_dict": T.MapType(T.StringType(), T.StringType()),
    "return_deadline_in_days": T.IntegerType(),
    "age_restriction": T.IntegerType(),
    "target_countries": T.ArrayType(T.StringType()),
}

FEED_SCHEMA = T.StructType(
    [T.StructField(c, FEED_NON_STRING.get(c, T.StringType())) for c in FEED_COLUMNS]
)
FLAT_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

# Fields a feed row must carry (not NULL, "" or []), in feed order.
REQUIRED_FIELDS = (
    "is_eligible_search", "is_eligible_checkout", "item_id", "title",
    "description", "url", "brand", "image_url", "price", "availability",
    "seller_name", "seller_url", "return_policy", "target_countries",
    "store_country",
)

# Allowed values of the enumerated feed fields.
AVAILABILITY_VALUES = ("in_stock", "out_of_stock", "pre_order", "backorder", "unknown")
AGE_GROUP_VALUES = ("newborn", "infant", "toddler", "kids", "adult")
CONDITION_VALUES = ("new", "refurbished", "used")
OVERSELL_MODES = ("in_stock", "backorder", "pre_order")
# Delta availability: these statuses count as "available".
DELTA_AVAILABLE = ("in_stock", "pre_order", "backorder")

# Length limits in characters (code points), in the order validation reports them.
MAX_LENGTHS = {
    "item_id": 100, "title": 150, "description": 5000, "brand": 70,
    "mpn": 70, "material": 100, "color": 40, "size": 20,
    "item_group_title": 150, "seller_name": 70,
}

# Store weight units and their feed abbreviations.
WEIGHT_UNITS = {"GRAMS": "g", "KILOGRAMS": "kg", "OUNCES": "oz", "POUNDS": "lb"}

# Option-name aliases (lower-cased) for the color, size and material columns.
OPTION_ALIASES = {
    "color": ("color", "colour", "颜色"),
    "size": ("size", "尺码", "尺寸"),
    "material": ("material", "材质"),
}

# Valid GTIN lengths.
GTIN_LENGTHS = (8, 12, 13, 14)

# Output formats and their file suffixes.
FORMAT_SUFFIX = {"jsonl.gz": ".jsonl.gz", "csv.gz": ".csv.gz", "tsv.gz": ".tsv.gz", "parquet": ".parquet"}

# Suggested maximum rows and bytes per shard; above them a shard is flagged.
MAX_ROWS_PER_SHARD = 500_000
MAX_BYTES_PER_SHARD = 500_000_000
MAX_SHARDS = 64
# Products per delta payload.
DELTA_BATCH_SIZE = 500
# Rejected rows in the quick-look sample.
REJECT_SAMPLE_SIZE = 200
# Reject-file titles are clamped to this many characters.
REJECT_TITLE_LIMIT = 120
# State format version written and accepted.
STATE_VERSION = 2

# Tracked fields of the change-detection state.
STATE_FIELDS = ("availability", "price", "sale_price", "title", "group_id")
