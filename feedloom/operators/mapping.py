"""Catalog row -> feed record.

Every operator here is narrow (no shuffle). `prepare_catalog` computes the reused
intermediates once, in a staged select, so later expressions do not repeat trims,
regexes or id parsing; each operator then adds its own output columns and can be
applied on its own or composed by `map_catalog`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedloom.config import Knobs
from feedloom.functions.html import html_to_text
from feedloom.functions.ids import bare_barcode, extract_id, gtin_valid
from feedloom.functions.money import comparable, is_positive, money_text, parse_amount
from feedloom.functions.text import all_trimmed, clamp, nonblank, trim_ws
from feedloom.functions.urls import add_variant_url, plain_urls, url_problem
from feedloom.schema import (
    FEED_COLUMNS, FEED_NON_STRING, MAX_LENGTHS, OPTION, OPTION_ALIASES, WEIGHT_UNITS,
)


# Text of the HTML description, where it was computed ahead for several profiles.
HTML_TEXT = "_html_text"

# Skip rules in the order they are tested; the first failure names the row's skip code.
SKIP_RULES = (
    "not_active", "no_url", "bad_url", "excluded_tag", "bad_price", "below_min_price",
    "no_image", "bad_image_url", "no_brand", "no_title", "bad_id",
)


def _bool_text(c: Column) -> Column:
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def _options_kept(raw: Column) -> Column:
    """Trimmed options without empty values and without the name 'Title'."""
    opts = F.coalesce(raw, F.array().cast(T.ArrayType(OPTION)))
    trimmed = F.transform(
        opts,
        lambda o: F.struct(
            F.coalesce(trim_ws(o["name"]), F.lit("")).alias("name"),
            F.coalesce(trim_ws(o["value"]), F.lit("")).alias("value"),
        ),
    )
    kept = F.filter(trimmed, lambda o: (o["value"] != "") & (o["name"] != "Title"))
    names = opts["name"]
    return F.when(all_trimmed(F.concat(names, opts["value"])) & ~F.array_contains(names, "Title"), opts).otherwise(kept)


def _options_unique(kept: Column) -> Column:
    """One entry per name, at the name's first position, holding its last value. Names seldom
    repeat, and only then are entries compared with each other."""
    names = kept["name"]
    tagged = F.transform(
        kept,
        lambda o, i: F.struct(
            o["name"].alias("name"),
            F.element_at(F.filter(kept, lambda p: p["name"] == o["name"]), -1)["value"].alias("value"),
            i.alias("i"),
        ),
    )
    firsts = F.filter(tagged, lambda x: F.array_position(names, x["name"]) == x["i"] + 1)
    merged = F.transform(firsts, lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), kept).otherwise(merged)


def _gallery_images() -> Column:
    """The product's distinct images but the main one."""
    given = F.coalesce(F.col("product")["media"]["nodes"]["preview"]["image"]["url"], F.array().cast("array<string>"))
    trimmed = F.array_remove(F.transform(given, lambda u: F.coalesce(trim_ws(u), F.lit(""))), "")
    return F.array_distinct(F.array_remove(F.when(all_trimmed(given), given).otherwise(trimmed), F.col("_main_img")))


def _extra_images() -> Column:
    """Valid extra images in order: the featured one leads unless the gallery has it."""
    featured, gallery = F.col("_featured_img"), F.col("_gallery")
    lead = F.when(
        (featured != "") & (featured != F.col("_main_img")) & ~F.array_contains(gallery, featured), F.array(featured)
    ).otherwise(F.array().cast("array<string>"))
    images = F.concat(lead, gallery)
    return F.when(plain_urls(F.array_join(images, ",")), images).otherwise(F.filter(images, lambda u: url_problem(u).isNull()))


def prepare_catalog(df: DataFrame) -> DataFrame:
    """Add the intermediates the operators share (columns prefixed `_`). Idempotent."""
    if "_item_num" in df.columns:
        return df
    stage1 = df.select(
        "*",
        F.coalesce(F.upper(F.col("product")["status"]) == "ACTIVE", F.lit(False)).alias("_active"),
        F.coalesce(trim_ws(F.col("product")["onlineStoreUrl"]), F.lit("")).alias("_store_url"),
        extract_id(F.col("id")).alias("_item_num"),
        extract_id(F.col("product")["id"]).alias("_product_num"),
        parse_amount(F.col("price")).alias("_price_amount"),
        parse_amount(F.col("compareAtPrice")).alias("_compare_amount"),
        F.coalesce(trim_ws(F.col("image.url")), F.lit("")).alias("_variant_img"),
        F.coalesce(trim_ws(F.col("product")["featuredMedia"]["preview"]["image"]["url"]), F.lit("")).alias("_featured_img"),
        F.coalesce(trim_ws(F.col("product")["vendor"]), F.lit("")).alias("_vendor"),
        F.coalesce(trim_ws(F.col("product")["title"]), F.lit("")).alias("_pt"),
        F.coalesce(trim_ws(F.col("title")), F.lit("")).alias("_vt"),
        F.col("product")["variantsCount"]["count"].alias("_n"),
        _options_kept(F.col("selectedOptions")).alias("_opts_kept"),
        F.col("title").alias("_raw_title"),
        bare_barcode(F.col("barcode")).alias("_barcode"),
    )
    is_default = (F.col("_vt") == "") | (F.lower(F.col("_vt")) == "default title")
    single = F.coalesce(F.col("_n") <= 1, F.lit(False))
    stage2 = stage1.select(
        "*",
        F.when(F.col("_variant_img") != "", F.col("_variant_img")).otherwise(F.col("_featured_img")).alias("_main_img"),
        F.when(is_default | single, F.col("_pt"))
        .otherwise(F.concat(F.col("_pt"), F.lit(" - "), F.col("_vt")))
        .alias("_title_raw"),
        _options_unique(F.col("_opts_kept")).alias("_opts"),
    )
    stage3 = stage2.drop("_opts_kept").withColumn("_gallery", _gallery_images())
    return stage3.withColumn("_extra_images", _extra_images()).drop("_gallery")


def with_html_text(df: DataFrame) -> DataFrame:
    """Add the text of active products' HTML descriptions, for a catalog that is mapped more
    than once. Mapping then uses it."""
    active = F.upper(F.col("product")["status"]) == "ACTIVE"
    return df if HTML_TEXT in df.columns else df.withColumn(HTML_TEXT, html_to_text(F.when(active, F.col("product")["descriptionHtml"])))


def prepare_for_profiles(df: DataFrame) -> DataFrame:
    """Add all that doesn't depend on a profile, before rows are repeated for each profile."""
    return with_html_text(prepare_catalog(df))


def _screen_code(k: Knobs) -> Column:
    tags = F.coalesce(F.col("product")["tags"], F.array().cast(T.ArrayType(T.StringType())))
    excluded = F.exists(
        tags, lambda t: F.coalesce(F.array_contains(k.exclude_tags, F.lower(trim_ws(t))), F.lit(False))
    )
    price = F.col("_price_amount")
    return (
        F.when(~F.col("_active"), F.lit("not_active"))
        .when(F.col("_store_url") == "", F.lit("no_url"))
        .when(url_problem(F.col("_store_url")).isNotNull(), F.lit("bad_url"))
        .when(excluded, F.lit("excluded_tag"))
        .when(price.isNull() | ~is_positive(F.col("price")), F.lit("bad_price"))
        .when(price < comparable(k.min_price), F.lit("below_min_price"))
        .when(F.col("_main_img") == "", F.lit("no_image"))
        .when(url_problem(F.col("_main_img")).isNotNull(), F.lit("bad_image_url"))
        .when((F.col("_vendor") == "") & (k.default_brand == ""), F.lit("no_brand"))
        .when(F.col("_title_raw") == "", F.lit("no_title"))
        .when(F.col("_item_num") == "", F.lit("bad_id"))
    )


def screen_variants(df: DataFrame, k: Knobs) -> DataFrame:
    """Add `skip_code`: the first of the eleven skip rules the row fails, else NULL."""
    return prepare_catalog(df).withColumn("skip_code", _screen_code(k))


def _price_exprs(k: Knobs) -> dict[str, Column]:
    on_sale = F.coalesce(F.col("_compare_amount") > F.col("_price_amount"), F.lit(False))
    return {
        "price": money_text(F.when(on_sale, F.col("compareAtPrice")).otherwise(F.col("price")), k.currency),
        "sale_price": money_text(F.when(on_sale, F.col("price")), k.currency),
    }


def resolve_prices(df: DataFrame, k: Knobs) -> DataFrame:
    """price / sale_price: a higher compare-at price becomes the price and the current
    price the sale price; otherwise no sale price."""
    return prepare_catalog(df).withColumns(_price_exprs(k))


def _availability_exprs(k: Knobs) -> dict[str, Column]:
    qty = F.col("inventoryQuantity")
    oversold = F.coalesce((F.col("inventoryPolicy") == "CONTINUE") & qty.isNotNull() & (qty <= 0), F.lit(False))
    mode = k.oversell_availability
    restock, lead = k.backorder_restock_days, k.preorder_lead_days
    restock_ok = F.coalesce(restock > 0, F.lit(False))
    lead_ok = F.coalesce(lead > 0, F.lit(False))
    sellable = F.coalesce(F.col("availableForSale"), F.lit(False))
    plain = ~sellable | ~oversold | (mode == "in_stock")
    status = (
        F.when(~sellable, F.lit("out_of_stock"))
        .when(plain, F.lit("in_stock"))
        .when(mode == "backorder", F.lit("backorder"))
        .when((mode == "pre_order") & lead_ok, F.lit("pre_order"))
        .when(mode == "pre_order", F.lit("backorder"))
        .otherwise(mode)
    )
    days = (
        F.when(plain, F.lit(None).cast("int"))
        .when(mode == "backorder", F.when(restock_ok, restock))
        .when(lead_ok, lead)
    )
    return {"availability": status, "availability_date": F.date_format(F.date_add(k.as_of, days), "yyyy-MM-dd")}


def derive_availability(df: DataFrame, k: Knobs) -> DataFrame:
    """availability / availability_date from sellability, inventory policy, quantity
    and the oversell setting."""
    return df.withColumns(_availability_exprs(k))


def _image_exprs(k: Knobs) -> dict[str, Column]:
    cap = k.max_additional_images
    capped = F.slice(F.col("_extra_images"), 1, F.greatest(cap, F.lit(0)))
    extras = F.when(k.emit_additional_images & (F.size(capped) > 0), F.array_join(capped, ","))
    return {"image_url": nonblank(F.col("_main_img")), "additional_image_urls": extras}


def select_images(df: DataFrame, k: Knobs) -> DataFrame:
    """image_url (variant image, else featured) and the ordered, distinct, valid,
    capped extras joined by ','."""
    return prepare_catalog(df).withColumns(_image_exprs(k))


def _option_raw_exprs() -> dict[str, Column]:
    opts = F.col("_opts")

    def alias_value(field: str) -> Column:
        names = OPTION_ALIASES[field]
        return F.get(F.filter(opts, lambda o: F.lower(o["name"]).isin(*names)), 0)["value"]

    return {
        "variant_dict": F.when(F.size(opts) > 0, F.map_from_entries(opts)),
        "_color": alias_value("color"),
        "_size": alias_value("size"),
        "_material": alias_value("material"),
    }


def _option_exprs(k: Knobs) -> dict[str, Column]:
    return {
        "color": clamp(F.col("_color"), MAX_LENGTHS["color"]),
        "size": clamp(F.col("_size"), MAX_LENGTHS["size"]),
        "material": clamp(F.col("_material"), MAX_LENGTHS["material"]),
        "size_system": F.when(F.col("_size").isNotNull(), nonblank(k.store_country)),
    }


def pivot_options(df: DataFrame, k: Knobs) -> DataFrame:
    """variant_dict (name -> value, first position, last value) and the color, size
    and material columns found through their aliases; size_system with a size."""
    df = prepare_catalog(df).withColumns(_option_raw_exprs()).withColumns(_option_exprs(k))
    return df.drop("_color", "_size", "_material")


def _title_exprs() -> dict[str, Column]:
    n = F.col("_n")
    variations = F.when(n.isNotNull(), n > 1).otherwise(F.size(F.col("_opts")) > 0)
    return {"title": clamp(F.col("_title_raw"), MAX_LENGTHS["title"]), "listing_has_variations": _bool_text(variations)}


def _group_title_expr() -> Column:
    pt = F.col("_pt")
    keep = (F.size(F.col("_opts")) > 0) & (pt != "") & (pt != F.col("title"))
    return F.when(keep, clamp(pt, MAX_LENGTHS["item_group_title"]))


def compose_titles(df: DataFrame) -> DataFrame:
    """title ('Product - Variant' for multi-variant products, clamped to 150),
    item_group_title and listing_has_variations."""
    df = prepare_catalog(df).withColumns(_title_exprs())
    return df.withColumn("item_group_title", _group_title_expr())


def _seo_text(k: Knobs) -> Column:
    return F.when(k.prefer_seo_description, nonblank(trim_ws(F.col("product")["seo"]["description"])))


def _description_expr(k: Knobs) -> Column:
    return F.coalesce(_seo_text(k), nonblank(F.col(HTML_TEXT)), nonblank(F.col("_title_raw")), F.lit(""))


def distinct_html(df: DataFrame, html: Column) -> DataFrame:
    """(_html_key, text) for each distinct HTML text of a column, decoded once."""
    texts = df.select(html.alias("html")).where("html IS NOT NULL").groupBy(F.md5("html").alias("_html_key")).agg(F.first("html").alias("html"))
    return texts.select("_html_key", html_to_text(F.col("html")).alias(HTML_TEXT))


def choose_descriptions(df: DataFrame, k: Knobs) -> DataFrame:
    """description: first non-empty of SEO text (when preferred), text of the HTML
    description, and the unclamped title; clamped to 5000.

    All variants of a product, in every snapshot, repeat its HTML. So each distinct text is
    decoded once and joined to its rows by a 128-bit hash. Rows that need no HTML have a key of
    their own, so that a shuffled join spreads them."""
    df = prepare_catalog(df)
    html = F.when(_seo_text(k).isNull(), F.col("product")["descriptionHtml"])
    own = F.concat(F.lit("-"), F.xxhash64("seq", "id").cast("string"))
    keyed = df.withColumn("_html_key", F.coalesce(F.md5(html), own))
    joined = keyed.join(distinct_html(df, html), "_html_key", "left")
    return joined.withColumn("description", clamp(_description_expr(k), MAX_LENGTHS["description"])).drop("_html_key", HTML_TEXT)


def _identifier_exprs() -> dict[str, Column]:
    return {
        "item_id": F.col("_item_num"),
        "group_id": F.when(F.col("_product_num") != "", F.col("_product_num")).otherwise(F.col("_item_num")),
        "gtin": F.when(gtin_valid(F.col("_barcode")), F.col("_barcode")),
        "_sku": nonblank(trim_ws(F.col("sku"))),
    }


def resolve_identifiers(df: DataFrame) -> DataFrame:
    """item_id, group_id (product id, else item id), gtin (valid barcode) and mpn
    (trimmed SKU when there is no GTIN)."""
    df = prepare_catalog(df).withColumns(_identifier_exprs())
    return df.withColumn("mpn", F.when(F.col("gtin").isNull(), F.col("_sku"))).drop("_sku")


def _brand_exprs(k: Knobs) -> dict[str, Column]:
    return {
        "_brand": F.coalesce(nonblank(F.col("_vendor")), nonblank(k.default_brand)),
        "product_category": F.coalesce(
            nonblank(trim_ws(F.col("product")["category"]["fullName"])), nonblank(trim_ws(F.col("product")["productType"]))
        ),
    }


def resolve_brand_category(df: DataFrame, k: Knobs) -> DataFrame:
    """brand: vendor, else the default brand (clamped to 70); product_category:
    taxonomy name, else product type."""
    df = prepare_catalog(df).withColumns(_brand_exprs(k))
    return df.withColumn("brand", clamp(F.col("_brand"), MAX_LENGTHS["brand"])).drop("_brand")


def _below_tie(v: Column, digits: Column) -> Column:
    """Whether a double, whose shortest form has these seven digits, is a little less than they
    say, or exactly that after an even digit.

    Digits and value differ by a power of ten. A product's rounding error is found from
    the halves of its factors, which is exact for powers up to 22: between 1e-16 and 1e29."""
    def halves(x: Column) -> tuple[Column, Column]:
        high = x * 134217729.0 - (x * 134217729.0 - x)
        return high, x - high

    def below(t: Column) -> Column:
        (ah, al), (bh, bl), product = halves(t.a), halves(t.b), t.a * t.b
        gap = (product - t.c) + (((ah * bh - product) + ah * bl + al * bh) + al * bl)
        gap = F.when(t.down, -gap).otherwise(gap)
        return (gap < 0) | ((gap == 0) & t.even)

    number, places = digits.cast("double"), 6 - F.floor(F.log10(v))
    small = places < 0
    power = F.concat(F.lit("1e"), F.abs(places).cast("string")).cast("double")
    terms = F.struct(F.when(small, number).otherwise(v).alias("a"), power.alias("b"), F.when(small, v).otherwise(number).alias("c"),
                     small.alias("down"), (F.substring(digits, 6, 1).cast("int") % 2 == 0).alias("even"))
    return F.transform(F.array(terms), below)[0]


def _general_format(v: Column) -> Column:
    """Six significant digits without trailing zeros, like C's %g.

    A seventh and last digit 5 only looks like a tie: the double lies a little to one side
    of it. Java rounds the digits, always up, so values that must go down are lowered first."""
    digits = F.regexp_replace(F.regexp_replace(v.cast("string"), r"E.*$|\.", ""), "^0+|0+$", "")
    tie = (F.length(digits) == 7) & digits.endswith("5")
    g = F.format_string("%g", F.when(F.when(tie, _below_tie(v, digits)), v * (1 - 1e-8)).otherwise(v))
    g = F.regexp_replace(g, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    g = F.regexp_replace(g, r"\.(e|$)", "$1")
    return F.when(v == F.lit(float("inf")), F.lit("inf")).otherwise(g)


def _shipping_exprs() -> dict[str, Column]:
    w = F.col("inventoryItem")["measurement"]["weight"]
    unit = None
    for store_unit, abbr in WEIGHT_UNITS.items():
        hit = w["unit"] == store_unit
        unit = F.when(hit, F.lit(abbr)) if unit is None else unit.when(hit, F.lit(abbr))
    # Spark orders NaN above all numbers.
    ok = F.coalesce((w["value"] > 0) & ~F.isnan(w["value"]), F.lit(False)) & w["unit"].isin(*WEIGHT_UNITS)
    ships = F.col("inventoryItem")["requiresShipping"]
    return {
        "weight": F.when(ok, _general_format(w["value"])),
        "item_weight_unit": F.when(ok, unit),
        "is_digital": _bool_text(~ships),
    }


def derive_shipping(df: DataFrame) -> DataFrame:
    """weight and item_weight_unit for a positive weight in a known unit; is_digital
    from requiresShipping."""
    return df.withColumns(_shipping_exprs())


def _seller_exprs(k: Knobs) -> dict[str, Column]:
    checkout = k.is_eligible_checkout
    return {
        "is_eligible_search": _bool_text(k.is_eligible_search),
        "is_eligible_checkout": _bool_text(checkout),
        "is_ads_eligible": _bool_text(k.is_ads_eligible),
        "seller_name": nonblank(clamp(k.seller_name, MAX_LENGTHS["seller_name"])),
        "seller_url": nonblank(k.seller_url),
        "seller_privacy_policy": F.when(checkout, nonblank(k.seller_privacy_policy)),
        "seller_tos": F.when(checkout, nonblank(k.seller_tos)),
        "accepts_returns": _bool_text(k.accepts_returns),
        "return_deadline_in_days": k.return_deadline_in_days,
        "return_policy": nonblank(k.return_policy),
        "condition": nonblank(k.condition),
        "age_group": nonblank(k.age_group),
        "gender": nonblank(k.gender),
        "warning": nonblank(k.warning),
        "age_restriction": k.age_restriction,
        "target_countries": k.target_countries,
        "store_country": nonblank(k.store_country),
    }


def add_seller_fields(df: DataFrame, k: Knobs) -> DataFrame:
    """Constant columns from the settings: eligibility, seller, returns, audience,
    countries. Privacy and terms URLs only when checkout is on."""
    return df.withColumns(_seller_exprs(k))


def _override_value(value: Column, column: str) -> Column:
    """A metafield text parsed to the type of the feed column it overrides."""
    dtype = FEED_NON_STRING.get(column)
    if dtype is None:
        return clamp(value, MAX_LENGTHS[column]) if column in MAX_LENGTHS else value
    if isinstance(dtype, T.ArrayType):
        return F.filter(F.transform(F.split(value, ","), lambda s: trim_ws(s)), lambda s: s != "")
    if isinstance(dtype, T.MapType):
        return F.from_json(value, dtype)
    return value.try_cast(dtype)


def _metafield_exprs(k: Knobs, columns: list[str], product: list[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    targets = sorted(k.metafield_columns() & set(FEED_COLUMNS))
    slots = k.metafield_slots
    if not targets or not slots:
        return {}, {}
    values = {f"_mf{i}": nonblank(trim_ws(F.col("product")[f"mf{i}"]["value"])) if f"mf{i}" in product else F.lit(None).cast("string") for i in range(slots)}
    out = {}
    for column in targets:
        expr = F.col(column) if column in columns else F.lit(None).cast(FEED_NON_STRING.get(column, T.StringType()))
        for i in range(slots):
            v = F.col(f"_mf{i}")
            hit = F.coalesce(k.metafield_target(i) == column, F.lit(False)) & v.isNotNull()
            expr = F.when(hit, _override_value(v, column)).otherwise(expr)
        out[column] = expr
    return values, out


def apply_metafields(df: DataFrame, k: Knobs) -> DataFrame:
    """Each non-empty (trimmed) metafield replaces its feed column, last of all;
    values are clamped where the column has a length limit. Later slots win."""
    df = prepare_catalog(df)
    values, out = _metafield_exprs(k, df.columns, df.schema["product"].dataType.names)
    if not out:
        return df
    return df.withColumns(values).withColumns(out).drop(*values)


def feed_values(df: DataFrame, k: Knobs, rows: Column | None = None) -> DataFrame:
    """Add the 44 feed columns to a catalog frame in three staged selects (metafields
    applied last). `rows` limits the expensive description work to those rows."""
    df = prepare_catalog(df)
    if HTML_TEXT not in df.columns:
        # A column of its own, so that no text is decoded twice.
        wanted = _seo_text(k).isNull() if rows is None else rows & _seo_text(k).isNull()
        df = df.withColumn(HTML_TEXT, html_to_text(F.when(wanted, F.col("product")["descriptionHtml"])))
    stage_a: dict[str, Column] = {}
    stage_a.update(_seller_exprs(k))
    stage_a.update(_identifier_exprs())
    stage_a.update(_title_exprs())
    stage_a["_description"] = _description_expr(k)
    stage_a["url"] = add_variant_url(F.col("_store_url"), F.col("_item_num"))
    stage_a.update(_brand_exprs(k))
    stage_a.update(_image_exprs(k))
    stage_a.update(_price_exprs(k))
    stage_a.update(_availability_exprs(k))
    stage_a.update(_option_raw_exprs())
    stage_a.update(_shipping_exprs())
    stage_a["review_count"] = F.lit(None).cast("string")
    stage_a["star_rating"] = F.lit(None).cast("string")
    product = df.schema["product"].dataType.names
    values, _ = _metafield_exprs(k, FEED_COLUMNS, product)
    stage_a.update(values)
    df = df.withColumns(stage_a)

    stage_b: dict[str, Column] = {
        "item_id": clamp(F.col("item_id"), MAX_LENGTHS["item_id"]),
        "mpn": clamp(F.when(F.col("gtin").isNull(), F.col("_sku")), MAX_LENGTHS["mpn"]),
        "description": clamp(F.col("_description"), MAX_LENGTHS["description"]),
        "brand": clamp(F.col("_brand"), MAX_LENGTHS["brand"]),
        "item_group_title": _group_title_expr(),
    }
    stage_b.update(_option_exprs(k))
    df = df.withColumns(stage_b)

    _, overrides = _metafield_exprs(k, df.columns, product)
    if overrides:
        df = df.withColumns(overrides)
    return df.drop("_sku", "_description", "_brand", "_color", "_size", "_material", *values)


def map_catalog(df: DataFrame, k: Knobs, keys: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """Rows that pass screening, mapped to seq, the batch keys and the 44 feed columns."""
    screened = screen_variants(df, k).filter(F.col("skip_code").isNull())
    mapped = feed_values(screened, k)
    extra = ["profile"] if "profile" in mapped.columns else []
    return mapped.select("seq", *keys, *extra, *FEED_COLUMNS)
