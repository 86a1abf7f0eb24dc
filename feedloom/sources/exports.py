"""Bulk (JSON lines) and paged (API page) exports, landed as raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from feedloom.functions.text import trim_ws
from feedloom.schema import VARIANT
from feedloom.sources.catalog import ROW_ID, conform_catalog, file_row_id
from feedloom.sources.staging import materialize

# Gap between pages in the derived arrival order; a page holds at most 250 nodes.
PAGE_STRIDE = 1_000_000

PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "productVariants",
                        T.StructType(
                            [
                                T.StructField(
                                    "pageInfo",
                                    T.StructType(
                                        [
                                            T.StructField("hasNextPage", T.BooleanType()),
                                            T.StructField("endCursor", T.StringType()),
                                        ]
                                    ),
                                ),
                                T.StructField("nodes", T.ArrayType(VARIANT)),
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)


def read_bulk_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed bulk-export lines (file_name, line_no, line) from Parquet."""
    df = spark.read.parquet(path)
    return df.select("file_name", "line_no", "line", file_row_id().alias(ROW_ID))


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSONL export files into (file_name, line_no, line), lines counted from 1.

    Spark reads a file in splits, so a line's number is its place in its split plus the lines of
    all splits before it. The lines are staged first: how Spark cuts files depends on the cores
    at hand, and must not change between counting and numbering."""
    meta, text = F.col("_metadata"), F.regexp_replace("value", "\r$", "")
    lines = materialize(spark.read.option("lineSep", "\n").text(path).select(
        meta["file_path"].alias("path"), meta["file_name"].alias("file_name"), meta["file_block_start"].alias("split"),
        F.monotonically_increasing_id().alias("place"), text.alias("line")), "export-lines")
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("path").orderBy("split")) - F.col("lines")
    offsets = splits.select("path", "split", (earlier - F.col("first") + 1).alias("shift"))
    numbered = lines.join(offsets, ["path", "split"]).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.select("file_name", "line_no", "line", F.xxhash64("path", "line_no").alias(ROW_ID))


# Quantities are read as they stand, to tell numbers from quoted digits.
LINE = T.StructType([T.StructField(f.name, T.VariantType() if f.name == "inventoryQuantity" else f.dataType) for f in VARIANT.fields])


def _parse_line(line: Column) -> Column:
    """The one JSON object of a line. Broken JSON, or anything after the object, fails the job."""
    # The null behind the line is only reached when the line neither ends the list nor adds to it.
    whole = F.from_json(F.concat(F.lit("["), line, F.lit(",null]")), T.ArrayType(LINE), {"mode": "FAILFAST"})
    return F.when(F.size(whole) == 2, whole[0]).otherwise(F.raise_error(F.lit("a bulk export line must hold one JSON object")))


def read_bulk_export(lines: DataFrame) -> DataFrame:
    """Parse bulk-export lines into catalog rows: blank lines are ignored, every other
    line must be valid JSON (a malformed line fails the job), and only objects whose id
    names a ProductVariant are kept. A quantity that isn't a JSON integer counts as absent.
    seq = line_no; rows are keyed by file_name."""
    if ROW_ID not in lines.columns:
        lines = lines.withColumn(ROW_ID, F.xxhash64("file_name", "line_no"))
    parsed = lines.filter(trim_ws(F.col("line")) != "").select(
        "file_name",
        F.col("line_no").alias("seq"),
        ROW_ID,
        _parse_line(F.col("line")).alias("v"),
    )
    variants = parsed.filter(F.col("v.id").contains("ProductVariant/")).select("file_name", "seq", ROW_ID, "v.*")
    quantity = F.col("inventoryQuantity")
    whole = F.when(F.schema_of_variant(quantity) == "BIGINT", F.try_variant_get(quantity, "$", VARIANT["inventoryQuantity"].dataType.simpleString()))
    return conform_catalog(variants.withColumn("inventoryQuantity", whole), keys=("file_name",))


def delivered_rows(catalog: DataFrame) -> DataFrame:
    """Bulk-export rows with their place in the export files, the product's main fields beside
    the variant's, all values as delivered."""
    product = {"product_id": "id", "product_title": "title", "status": "status", "tags": "tags"}
    return catalog.select(
        "file_name", F.col("seq").alias("line_no"), "id", "title", "sku", "barcode", "price", "compareAtPrice", "availableForSale",
        "inventoryQuantity", "inventoryPolicy", "selectedOptions", *[F.col("product")[f].alias(c) for c, f in product.items()])


def read_paged_export(pages: DataFrame) -> DataFrame:
    """Unnest landed API pages into one catalog row per variant node, in page order.
    A retried page stored twice is read once. seq = page_no * 1e6 + position in page;
    rows are keyed by export_id."""
    if ROW_ID not in pages.columns:
        pages = pages.withColumn(ROW_ID, F.xxhash64("export_id", "page_no"))
    once = pages.dropDuplicates(["export_id", "page_no"])
    parsed = once.select(
        "export_id",
        "page_no",
        ROW_ID,
        F.from_json("body", PAGE_SCHEMA, {"mode": "FAILFAST"}).alias("page"),
    )
    nodes = parsed.select(
        "export_id", "page_no", ROW_ID, F.posexplode("page.data.productVariants.nodes").alias("pos", "v")
    )
    rows = nodes.select(
        "export_id",
        (F.col("page_no") * F.lit(PAGE_STRIDE) + F.col("pos")).alias("seq"),
        F.xxhash64(F.col(ROW_ID), F.col("pos")).alias(ROW_ID),
        "v.*",
    )
    return conform_catalog(rows, keys=("export_id",))
