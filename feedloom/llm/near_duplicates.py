"""Documents that share most of their word shingles: a Jaccard join over count vectors.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. The join indexes count vectors in R-trees: the shingles of a document are
hashed into groups, the group counts are its point, and two documents can't share more
shingles than the sum of their smaller coordinates. Tree nodes carry coordinate maxima,
so whole branches fall to the same bound; surviving pairs are verified on the sets.

One tree over a corpus would not fit a task, so documents meet in buckets of equal
combined minimum hashes. With 28 buckets of three, a pair right at the threshold shares
none with a chance below one in a million, a closer pair with far less. The exact join
puts a document in a bucket for each of the smallest quarter of its shingles' hashes: two
linked documents always share one of these, but long documents have many buckets.

Large groups stay linear: documents with equal sets are one node; nodes first try the
bucket's centre; buckets whose nodes are all connected by then are done. Only buckets that
still hold several components are searched with trees, and large ones in parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from feedloom.llm.components import components
from feedloom.llm.staging import documents, in_small_batches, lists, materialize, sheltered
from feedloom.llm.text import SPACES, distinct_shingles, mix, shingle_sets, slices, split_words

BANDS, DEPTH = 28, 3
GROUPS = 64
LEAF = 16
# Mean number of documents, and of text bytes, in a part of a bucket. A task holds two parts.
PART, PART_BYTES = 2048, 16 << 20
SIGNATURE = "_n long, _set string, _keys array<long>"
_seeds = mix(np.arange(1, BANDS * DEPTH + 1, dtype="u8")) | np.uint64(1)


def least_hashes(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest quarter of each sorted set, and one more, with set offsets.

    Two linked sets share at least three quarters of either. So at most a quarter of a set
    comes before the smallest hash that both hold, and that hash is among these of both."""
    size = np.diff(first)
    count = np.where(size > 0, size // 4 + 1, 0)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], size)
    return hashes[place < np.repeat(count, size)], np.concatenate(([0], np.cumsum(count)))


def signatures(column: pa.Array, exact: bool = False) -> list[pa.Array]:
    """For each text: size and fingerprint of its shingle set, and its bucket keys."""
    hashes, first = distinct_shingles(split_words(column, SPACES))
    size, some = np.diff(first), np.diff(first) > 0
    begin = first[:-1][some]
    fold = lambda x: np.add.reduceat(x, begin) if len(begin) else np.zeros(0, "u8")
    marks = np.zeros((len(size), 2), "u8")
    marks[some, 0], marks[some, 1] = fold(mix(hashes)), fold(mix(hashes + np.uint64(12345)))
    names = pa.array([f"{a:016x}{b:016x}" for a, b in marks.tolist()])
    if exact:
        least, ends = least_hashes(hashes, first)
        return [pa.array(size), names, lists(least.view("i8"), ends)]
    keys = np.zeros((int(some.sum()), BANDS), "u8")
    for band in range(BANDS if len(begin) else 0):
        for k in range(DEPTH):
            least = np.minimum.reduceat((hashes * _seeds[band * DEPTH + k]) ^ (hashes >> np.uint64(31)), begin)
            keys[:, band] = mix(keys[:, band] + least + np.uint64(band))
    count = np.where(some, BANDS, 0)
    return [pa.array(size), names, lists(keys.ravel().view("i8"), np.concatenate(([0], np.cumsum(count))))]


def signed(docs: DataFrame, exact: bool = False) -> DataFrame:
    """The documents with a row number and their signatures, written once."""
    schema = StructType([*docs.schema, *StructType.fromDDL(SIGNATURE)])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, *signatures(rows.column("text"), exact)], schema.names)

    return materialize(in_small_batches(docs).mapInArrow(sign, schema).withColumn("_row", F.monotonically_increasing_id()), "signed")


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least 0.75."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 4 * shared >= 3 * (len(both) - shared)


def verify(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The pairs (a, b) that link, judged by their whole texts."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                (x, fx), (y, fy) = (shingle_sets(rows.column(c)) for c in ("text", "other"))
                good = [alike(x[fx[i] : fx[i + 1]], y[fy[i] : fy[i + 1]]) for i in range(rows.num_rows)]
                yield rows.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = bodies.select(F.col("node").alias("a"), "text")
    right = bodies.select(F.col("node").alias("b"), F.col("text").alias("other"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other").mapInArrow(judge, "a long, b long")


class Tree:
    """An R-tree over count vectors. Nodes hold coordinate maxima, the least set size, and
    their rows or two children."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.most, self.size, self.rows, self.children = own.max(0), int(own.sum(1).min()), rows, ()
        if len(rows) > LEAF:
            order = rows[np.argsort(own[:, own.std(0).argmax()], kind="stable")]
            self.children = (Tree(points, order[: len(order) // 2]), Tree(points, order[len(order) // 2 :]))

    def may_link(self, other: Tree) -> bool:
        return 7 * int(np.minimum(self.most, other.most).sum()) >= 3 * (self.size + other.size)


def candidates(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that the summed coordinate minima allow to link, leaf by leaf."""
    root = Tree(points, np.arange(len(points)))
    size, stack = points.sum(1), [(root, root)]
    while stack:
        one, two = stack.pop()
        if not one.may_link(two):
            continue
        if one.children or two.children:
            if one is two:
                a, b = one.children
                stack += [(a, a), (a, b), (b, b)]
            elif one.children and (not two.children or len(one.rows) >= len(two.rows)):
                stack += [(child, two) for child in one.children]
            else:
                stack += [(one, child) for child in two.children]
            continue
        shared = np.minimum(points[one.rows][:, None], points[two.rows]).sum(2)
        i, j = np.nonzero(7 * shared >= 3 * (size[one.rows][:, None] + size[two.rows]))
        a, b = one.rows[i], two.rows[j]
        yield (a[a < b], b[a < b]) if one is two else (a, b)


def bucket_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the components of one bucket, as few as connect them."""
    sets, first = shingle_sets(pa.array(rows["text"], pa.large_string()))
    owner = np.repeat(np.arange(len(rows)), np.diff(first))
    points = np.bincount(owner * GROUPS + (sets % np.uint64(GROUPS)).astype("i8"), minlength=len(rows) * GROUPS).reshape(-1, GROUPS).astype("i4")
    group = np.unique(rows["component"], return_inverse=True)[1]
    node, found = rows["node"].to_numpy(), []
    for a, b in candidates(points):
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            if group[i] != group[j] and alike(sets[first[i] : first[i + 1]], sets[first[j] : first[j + 1]]):
                group[group == group[j]] = group[i]
                found.append((node[i], node[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def in_parts(members: DataFrame) -> DataFrame:
    """Rows of buckets (key, node, members, bytes), once for every two parts of the bucket that must meet."""
    parts = F.ceil(F.greatest(F.col("members") / PART, F.col("bytes") / PART_BYTES, F.lit(1)))
    own = F.pmod(F.xxhash64("node"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    split = members.withColumn("own", own).withColumn("other", other)
    return split.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "members", "bytes")


def link_sets(rows: DataFrame) -> DataFrame:
    """(node, component) for every distinct shingle set that links with another one."""
    nodes = rows.where("_n > 0").groupBy("_set").agg(F.min("_row").alias("node"))
    chosen = rows.join(nodes.select("node"), F.col("_row") == F.col("node"), "left_semi")
    keyed = materialize(chosen.select(F.col("_row").alias("node"), F.explode("_keys").alias("key")), "buckets")
    shared = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(keyed.join(shared, "key"), "members")
    wanted = members.select("node").distinct()
    bodies = materialize(rows.select(F.col("_row").alias("node"), "text", F.octet_length("text").alias("size")).join(wanted, "node"), "texts")

    stars = members.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = materialize(verify(stars, bodies), "links")
    known = components(links)

    grouped = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    # Buckets of the same components and nodes need one search only.
    open_ = materialize(grouped.join(mixed, "key").select("key", "node", "component").join(bodies.select("node", "size"), "node"), "open-buckets")
    content = open_.groupBy("key").agg(F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content"), F.count(F.lit(1)).alias("members"), F.sum("size").alias("bytes"))
    chosen = content.groupBy("content").agg(F.min(F.struct("key", "members", "bytes")).alias("bucket")).select("bucket.*")
    once = in_parts(open_.drop("size").join(chosen, "key"))
    more = once.join(bodies.drop("size"), "node").groupBy("key", "low", "high").applyInPandas(bucket_links, "a long, b long")
    return components(links.unionByName(materialize(more, "links")))


def group_near_duplicates(docs: DataFrame, exact: bool = False) -> DataFrame:
    """Add `_row`, `_n` (size of the shingle set) and `_group` to documents.

    `_group` is the same for all rows that links connect. Texts shorter than five words
    are one shingle as a whole. Null texts and texts without words have `_n` 0 and stand
    alone. Repeated rows fall in one group. An empty table gives no rows. With `exact`, no link
    is missed, at the price of more buckets."""
    rows = signed(docs, exact)
    linked = link_sets(rows)
    heads = rows.where("_n > 0").groupBy("_set").agg(F.min("_row").alias("node"))
    named = heads.join(linked, "node", "left").select("_set", F.coalesce("component", "node").alias("_group"))
    joined = rows.drop("_keys").join(named, "_set", "left")
    return joined.withColumn("_group", F.when(F.col("_n") > 0, F.col("_group")).otherwise(F.col("_row"))).drop("_set")


@sheltered
def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without near duplicates: of each group, the row with the smallest doc_id stays."""
    grouped = group_near_duplicates(docs)
    first = grouped.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_kept"))
    return grouped.join(first.select("_kept"), F.col("_row") == F.col("_kept"), "left_semi").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the smallest doc_id that links lead to."""
    grouped = materialize(group_near_duplicates(documents(spark, folder).select("doc_id", "text")).select("doc_id", "_n", "_group"), "groups")
    least = grouped.groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "_group").select("doc_id", F.col("_n").alias("n_shingles"), "component_id")
