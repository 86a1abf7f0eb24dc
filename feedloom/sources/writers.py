"""Feed and reject sinks.

Feed shards: rows are placed by the stable item-id hash and sorted by item id within a
shard. A shard of text is cut into slices that tasks compress side by side, each as a gzip
member, and the members are then joined in order to one file of the fixed shard name; a
shard with no rows still gets its (empty) file. Slices begin at items chosen by a hash of
their id, so identical content gives identical bytes, however Spark deals the rows out, and
gzip output carries no timestamp. Parquet shards are written by one task each."""

from __future__ import annotations

import gzip
import itertools
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from feedloom.operators.shards import flatten_feed, shard_files, shard_of
from feedloom.schema import FEED_COLUMNS, FEED_SCHEMA, FLAT_FEED_SCHEMA, FORMAT_SUFFIX, MAX_SHARDS
from feedloom.sources import files
from feedloom.sources.staging import shuffles_freed

GZIP_LEVEL = 6
# Mean number of rows in a slice.
SLICE_ROWS = 1 << 14
# Files that are joined or moved at once.
MOVES = 16
RUN, FILE = "_run", "_file"


def csv_options(sep: str) -> dict[str, str]:
    """Minimal quoting, doubled quotes, '' for absent, values not trimmed, '\\n' ends."""
    return {
        "sep": sep, "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true", "quoteAll": "false",
        "emptyValue": "", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "encoding": "UTF-8", "compression": "gzip",
    }


def _empty_shard_bytes(fmt: str) -> bytes:
    if fmt == "jsonl.gz":
        return gzip.compress(b"", compresslevel=GZIP_LEVEL, mtime=0)
    if fmt in ("csv.gz", "tsv.gz"):
        sep = "," if fmt == "csv.gz" else "\t"
        return gzip.compress((sep.join(FEED_COLUMNS) + "\n").encode(), compresslevel=GZIP_LEVEL, mtime=0)
    raise ValueError(fmt)


def slice_number(rows: DataFrame, every: int) -> Column:
    """Which slice of its shard (`_shard`) a row belongs to, counted over all shards.

    About one item in `every` opens a slice. Only the ids of these items are collected."""
    opens = F.pmod(F.xxhash64("item_id", F.lit("slice")), F.lit(every)) == 0
    key = F.concat_ws("\u0000", "_shard", "item_id")
    bounds = np.array(sorted(r[0] for r in rows.filter(opens).select(key).distinct().toLocalIterator()), object)

    @pandas_udf(T.IntegerType())
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(object), "right"), dtype="int32")

    return number(key) if len(bounds) else F.lit(0)


def write_feed(rows: DataFrame, folder: str, fmt: str, shard_count: int, base_name: str | None = None, slice_rows: int = SLICE_ROWS) -> list[str]:
    """Write feed rows (typed 44 columns) as `shard_count` files in `folder`, named by
    the shard rule, empty shards included. Returns the file paths in shard order."""
    return write_feeds(rows.withColumn(RUN, F.lit(0).cast("long")), {0: folder}, fmt, shard_count, base_name, slice_rows)[0]


def write_feeds(rows: DataFrame, folders: dict[int, str], fmt: str, shard_count: int, base_name: str | None = None,
                slice_rows: int = SLICE_ROWS, shards: dict[int, set[int]] | None = None) -> dict[int, list[str]]:
    """Write the feeds of several runs in one job, each as by write_feed. Rows carry the number
    of their run in `_run`, and `folders` has every run's folder by that number. `shards` names
    the shards to write for each run, if not all; `rows` then holds no others."""
    if fmt not in FORMAT_SUFFIX:
        raise ValueError(f"unsupported output format {fmt}")
    if not 1 <= shard_count <= MAX_SHARDS:
        raise ValueError(f"shard count must be within 1..{MAX_SHARDS}")
    if not folders:
        return {}
    spark = rows.sparkSession
    names = shard_files(base_name or f"feed{FORMAT_SUFFIX[fmt]}", shard_count)
    data = rows.select(RUN, *FEED_COLUMNS) if fmt == "jsonl.gz" else flatten_feed(rows, (RUN,))
    data = data.withColumn("_shard", F.concat_ws("-", RUN, shard_of(F.col("item_id"), shard_count))).drop(RUN)
    place = F.lit(0) if fmt == "parquet" else slice_number(data, slice_rows)
    # One partition column: Spark drops a constant one from the sort, and would then sort again
    # by partition only, which loses the order of rows.
    data = data.withColumn("_part", F.format_string("%s-%09d", "_shard", place)).drop("_shard")
    ordered = data.repartition("_part").sortWithinPartitions("_part", "item_id")
    staging = f"{next(iter(folders.values()))}/_staging-{uuid.uuid4().hex[:12]}"
    writer = ordered.write.partitionBy("_part").mode("errorifexists")
    with shuffles_freed(spark):
        if fmt == "jsonl.gz":
            writer.option("compression", "gzip").option("ignoreNullFields", "true").json(staging)
        elif fmt in ("csv.gz", "tsv.gz"):
            writer.options(**csv_options("," if fmt == "csv.gz" else "\t") | {"header": "false"}).csv(staging)
        else:
            writer.option("compression", "zstd").parquet(staging)
    if fmt == "parquet":
        blank = f"{staging}/_empty"
        spark.createDataFrame([], FLAT_FEED_SCHEMA).coalesce(1).write.option("compression", "zstd").parquet(blank)
        blank = files.list_files(spark, blank)[0]
    parts = defaultdict(list)
    for path in files.list_dirs(spark, staging):
        if "/_part=" in path:
            run, shard, _ = path.rsplit("/_part=", 1)[1].rsplit("-", 2)
            parts[int(run), int(shard)] += files.list_files(spark, path)

    def finish(run: int, shard: int) -> None:
        found, target = parts[run, shard], f"{folders[run]}/{names[shard]}"
        if fmt == "parquet" and len(found) > 1:
            raise RuntimeError(f"shard {shard} was written as {len(found)} files")
        if fmt == "parquet" and not found:
            files.copy(spark, blank, target)
        elif fmt == "jsonl.gz" and found:
            files.join(spark, found, target)
        elif fmt == "parquet":
            files.rename(spark, found[0], target)
        else:
            # A member with the header, or with nothing, comes first.
            head = f"{staging}/_head-{run}-{shard}"
            files.write_bytes(spark, head, _empty_shard_bytes(fmt))
            files.join(spark, [head, *found], target)
        # Joined slices go at once: together they are as large as the feed.
        for part in found:
            files.remove_own(spark, part)

    with ThreadPoolExecutor(MOVES) as pool:
        wanted = [(run, shard) for run, shard in itertools.product(folders, range(shard_count)) if shards is None or shard in shards[run]]
        for done in [pool.submit(finish, *one) for one in wanted]:
            done.result()
    files.remove_own(spark, staging)
    return {run: [f"{folder}/{name}" for name in names] for run, folder in folders.items()}


def read_feed(spark, paths: list[str], fmt: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read feed files back (all columns as the format stores them). `keep` may ask for FILE,
    the path of each row's file."""
    schema = FEED_SCHEMA if fmt == "jsonl.gz" else FLAT_FEED_SCHEMA
    reader = spark.read.schema(schema)
    if fmt == "jsonl.gz":
        back = reader.json(paths)
    elif fmt == "parquet":
        back = reader.parquet(*paths)
    else:
        opts = csv_options("," if fmt == "csv.gz" else "\t")
        opts.pop("compression")
        back = reader.options(**opts, multiLine=True).csv(paths)
    kept = [F.col("_metadata.file_path").alias(FILE)] if FILE in keep else []
    # an empty CSV field means absent, which the all-string form writes as ''
    delimited = fmt in ("csv.gz", "tsv.gz")
    return back.select(*kept, *[F.coalesce(F.col(c), F.lit("")).alias(c) if delimited else F.col(c) for c in FEED_COLUMNS])


def write_rejects(rejects: DataFrame, folder: str, key: str | None = None) -> str:
    """Write every rejected row as CSV with header item_id,title,reason, in arrival
    order within each file; the folder holds one or more part files, or with `key`
    a folder of them for each value of that column."""
    keys = [key] if key else []
    out = rejects.select(*keys, "seq", "item_id", "title", "reason").sortWithinPartitions(*keys, "seq").drop("seq")
    opts = csv_options(",")
    opts.pop("compression")
    out.write.mode("errorifexists").partitionBy(*keys).options(**opts).csv(folder)
    return folder
