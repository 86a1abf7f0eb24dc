"""Landed catalog readers and schema conformance."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from feedloom.schema import CORE_PRODUCT_FIELDS, CORE_VARIANT_FIELDS, METAFIELD, PRODUCT, SNAPSHOT_ROW, VARIANT

# Hidden per-row identity used to break ties between exact copies of a row.
ROW_ID = "_rid"
# Neighbouring rows that stay together when a catalog is dealt out to tasks.
BLOCK_ROWS = 256
# Tasks for each core, at least, that such a catalog is dealt out to.
SPREAD_TASKS = 3


def file_row_id() -> Column:
    """Stable identity of a row of a Parquet scan: hash of its file path and row index.
    Recomputing a lost task yields the same value."""
    return F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def file_block() -> Column:
    """The block of neighbouring rows of a Parquet scan that a row belongs to."""
    return F.xxhash64(F.col("_metadata.file_path"), F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))


def with_metafields(want: T.StructType, have: T.DataType) -> T.StructType:
    """The product schema with every positional metafield (mf0, mf1, ...) a catalog has."""
    names = have.names if isinstance(have, T.StructType) else []
    more = [n for n in names if re.fullmatch(r"mf\d+", n) and n not in want.names]
    return T.StructType([*want.fields, *[T.StructField(n, METAFIELD) for n in more]])


def read_snapshots(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read landed variant snapshots with the explicit nested schema and as many metafields
    as the files have.

    A snapshot lands in few files, so work on one snapshot at a time would leave most tasks
    without rows. With `spread` rows are dealt out evenly, in blocks of neighbours: these share
    their product, which keeps tables small that are written from them. A filter on the result
    still applies before rows are moved."""
    product = {f.name: f.dataType for f in spark.read.parquet(path).schema}.get("product")
    fields = [T.StructField("product", with_metafields(PRODUCT, product)) if f.name == "product" else f for f in SNAPSHOT_ROW]
    df = spark.read.schema(T.StructType(fields)).parquet(path)
    rows = df.select(*SNAPSHOT_ROW.fieldNames(), file_row_id().alias(ROW_ID), file_block().alias("_block"))
    # Mapping takes long for few bytes, so the number of tasks follows the cores, not the size.
    tasks = max(SPREAD_TASKS * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (rows.repartition(tasks, "_block") if spread else rows).drop("_block")


def _conform(c: Column, have: T.DataType, want: T.DataType, path: str, core: tuple[str, ...]) -> Column:
    if isinstance(want, T.StructType):
        if not isinstance(have, T.StructType):
            raise ValueError(f"{path} must be a struct")
        present = {f.name: f.dataType for f in have.fields}
        parts = []
        for f in want.fields:
            if f.name in present:
                parts.append(_conform(c[f.name], present[f.name], f.dataType, f"{path}.{f.name}", ()).alias(f.name))
            elif f.name in core:
                raise ValueError(f"catalog is missing the core field {path}.{f.name}")
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(c.isNotNull(), F.struct(*parts))
    return c.cast(want) if have != want else c


def conform_catalog(df: DataFrame, keys: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """Bring any catalog frame to the variant schema: optional groups that are missing
    become typed NULLs, a missing core field is an error. Keeps `seq`, the batch keys
    and the row identity (an in-memory frame without one gets a generated id)."""
    present = {f.name: f.dataType for f in df.schema.fields}
    if "seq" not in present:
        raise ValueError("catalog rows need a seq column (arrival order)")
    cols = [F.col("seq").cast("long").alias("seq")]
    cols += [F.col(k) for k in keys]
    if "landed_at" in present and "landed_at" not in keys:
        cols.append(F.col("landed_at"))
    for f in VARIANT.fields:
        if f.name in present:
            core = CORE_PRODUCT_FIELDS if f.name == "product" else ()
            want = with_metafields(PRODUCT, present[f.name]) if f.name == "product" else f.dataType
            cols.append(_conform(F.col(f.name), present[f.name], want, f.name, core).alias(f.name))
        elif f.name in CORE_VARIANT_FIELDS or f.name == "product":
            raise ValueError(f"catalog is missing the core field {f.name}")
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    rid = F.col(ROW_ID) if ROW_ID in present else F.monotonically_increasing_id()
    return df.select(*cols, rid.alias(ROW_ID))


def attach_products(variants: DataFrame, products: DataFrame, product_key: str = "product_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """Embed the parent product when a catalog lands as two tables. Variants whose
    product is unknown keep a NULL product and are later skipped as not active. `keys` are
    further columns that both tables share, such as the snapshot."""
    product_cols = [c for c in with_metafields(PRODUCT, products.schema).names if c in products.columns]
    nested = products.select(
        *keys, F.col("id").alias(product_key), F.struct(*[F.col(c) for c in product_cols]).alias("product")
    )
    return variants.drop("product").join(nested, [*keys, product_key], "left").drop(product_key)
