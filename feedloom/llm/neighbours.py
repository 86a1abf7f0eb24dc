"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each
over another projection and shift. Spark range-partitions each ordering into windows of
equal size; a query is compared with its own window and the two beside it, the results of
all orderings merge, and the merged candidates are ranked by the true measure.

Curves keep clustered vectors together but can't order vectors that spread evenly in many
dimensions. So the merged windows only set the bar: every window whose centre and radius
allow a better inner product than a query's worst neighbour so far is searched as well.
The result is then exact, and the better the curves fit the data, the fewer windows remain.
Without that second step the work grows in proportion to the table, and so do the misses
where vectors spread evenly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedloom.llm.staging import materialize, table
from feedloom.operators.ordering import positions

WINDOW_ROWS = 1 << 14
QUERIES = 1 << 14
SPAN = 1024
DIMENSIONS = 6
BITS = 10
FOUND = "query_id long, row long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (rows) of `bits` bits a coordinate.

    The coordinates are turned into the curve's transposed form, then interleaved."""
    x = cells.astype("i8").T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit directions on one curve: a random projection, shifted, cut into cells."""
    rng = np.random.default_rng(100 + curve)
    basis = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    place = np.clip((unit @ basis) * np.sqrt(vectors.shape[1]) / 8 + 0.5, 0, 0.999) * 0.5 + rng.uniform(0, 0.5, basis.shape[1])
    return hilbert_keys((place * (1 << BITS)).astype("i8"), BITS)


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components that aren't all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def order_on_curves(rows: DataFrame, curves: int) -> DataFrame:
    """Rows once per curve, with `key` along it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 1))
            for curve in range(curves if batch.num_rows else 0):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, curve, "i4")), pa.array(curve_keys(vectors, curve))], [*batch.schema.names, "curve", "key"])

    return rows.mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, curve int, key long")


def inner_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Products of the rows a[i] and b[j], added up in one fixed order, so that equal vectors
    have equal scores wherever they lie. A matrix product doesn't promise that."""
    total = np.zeros(len(i))
    for x, y in zip(a.T, b.T, strict=True):
        total += x[i] * y[j]
    return total


def nearest_in(ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of some vectors to each query, without the query's own row
    and without those below the query's `bar`."""
    found, every, bars, own = [], np.stack(queries["vector"]), queries["bar"].to_numpy(), queries["row"].to_numpy()
    longest = np.linalg.norm(vectors, axis=1).max()
    for low in range(0, len(every), 256):
        asked, bar, row = every[low : low + 256], bars[low : low + 256], own[low : low + 256]
        rough = asked @ vectors.T
        rough[row[:, None] == rows] = -np.inf
        # What the matrix product may be off by; all that could be among the k best are scored again.
        slack = 1e-12 * np.linalg.norm(asked, axis=1) * longest
        kth = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(asked), -np.inf)
        q, at = np.nonzero((rough >= (np.maximum(kth, bar) - slack)[:, None]) & (rough > -np.inf))
        score = inner_products(asked, vectors, q, at)
        order = np.lexsort((rows[at], ids[at], -score, q))
        q, at, score = q[order], at[order], score[order]
        keep = (np.arange(len(q)) - np.searchsorted(q, q) < k) & (score >= bar[q])
        found.append(pd.DataFrame({"query_id": row[q[keep]], "row": rows[at[keep]], "vec_id": ids[at[keep]], "score": score[keep]}))
    return pd.concat(found)


def ball(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Centre of some vectors and the largest distance from it."""
    centre = vectors.mean(0)
    return centre, float(np.sqrt(((vectors - centre) ** 2).sum(1).max()))


def may_reach(asked: pd.DataFrame, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each query and window: False if centre and radius rule out a score of the query's `bar`."""
    vectors = np.stack(asked["vector"])
    most = vectors @ centres.T + np.linalg.norm(vectors, axis=1)[:, None] * radii
    return most + 1e-9 * np.abs(most) + 1e-9 >= asked["bar"].to_numpy()[:, None]


def search(windows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Compare windows with the queries sent to them. Both have `curve`, `window` and `part`."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not left.empty and not right.empty:
            vectors = np.stack(left["vector"])
            centre, radius = ball(vectors)
            right = right[may_reach(right, centre[None], np.array([radius]))[:, 0]]
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "row": [], "vec_id": [], "score": []})
        return nearest_in(left["vec_id"].to_numpy(), left["row"].to_numpy(), vectors, right, k)

    keys = ["curve", "window", "part"]
    return windows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, FOUND)


def merge(found: DataFrame, k: int) -> DataFrame:
    """The k best of what several windows found for each query, with their ranks from 1."""
    once = found.groupBy("query_id", "row").agg(F.max("vec_id").alias("vec_id"), F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id", "row")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def bounds(windows: DataFrame) -> DataFrame:
    """Centre and radius of each window of the first curve."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        centre, radius = ball(np.stack(rows["vector"]))
        return pd.DataFrame({"window": rows["window"].iloc[:1], "centre": [centre], "radius": [radius]})

    return windows.groupBy("window").applyInPandas(run, "window long, centre array<double>, radius double")


def reachable(asked: pd.DataFrame, limits: pd.DataFrame) -> pd.DataFrame:
    """Each window once in which some query of a block may find a score of its `bar`."""
    if asked.empty or limits.empty:
        return pd.DataFrame({"window": [], "part": []})
    near = may_reach(asked, np.stack(limits["centre"]), limits["radius"].to_numpy()).any(0)
    return pd.DataFrame({"window": limits["window"].to_numpy()[near], "part": asked["part"].iloc[0]})


def by_names(found: DataFrame, rows: DataFrame) -> DataFrame:
    """Results with the vec_id of each query in place of its row number."""
    names = rows.where("asks").select(F.col("row").alias("query_id"), F.col("vec_id").alias("asked"))
    return found.join(names, "query_id").select(F.col("asked").alias("query_id"), "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: Column, k: int = 20, curves: int = 3, exact: bool = True, window_rows: int | None = None) -> DataFrame:
    """The k nearest rows by inner product for each row of (vec_id, embedding) that `queries` selects.

    Null, zero and non-finite vectors and those with null components take no part. Rows
    that repeat are candidates for each other. Ties go to the smaller vec_id; with fewer
    candidates than k, all are returned. Vectors must have one length; other columns are
    ignored.

    With `exact` off, a query is compared only with its own and the neighbouring windows of
    each curve. Scores and order are right, but nearer rows may be missed. Windows have
    `window_rows` rows, WINDOW_ROWS if not given: larger ones miss less and cost more."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), queries.alias("asks")).where(usable("vector"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    keyed = order_on_curves(rows, curves)
    order = F.struct("key", "row")
    placed = positions(keyed, ["curve"], order, "place").withColumn("window", F.floor(F.col("place") / (window_rows or WINDOW_ROWS)))
    placed = materialize(placed.withColumn("part", F.lit(0)).select("curve", "window", "part", "row", "vec_id", "vector", "asks"), "windows")
    asked = placed.where("asks").drop("asks").withColumn("bar", F.lit(float("-inf")))

    beside = F.explode(F.array(*[F.col("window") + s for s in (-1, 0, 1)]))
    first = materialize(merge(search(placed.drop("asks"), asked.withColumn("window", beside), k), k), "candidates")
    if not exact:
        return by_names(first, rows)

    # Windows of the first curve that may hold something better than a query's worst so far.
    # Neighbours on the curve form blocks of queries, and each block is held against a span of windows at a time.
    worst = first.where(F.col("rank") == k).select(F.col("query_id").alias("row"), F.col("score").alias("bar"))
    own = asked.where("curve = 0").drop("part", "bar").join(worst, "row", "left").fillna(float("-inf"), ["bar"])
    own = positions(own, ["curve"], F.struct("window", "row"), "place").drop("window")
    own = own.withColumn("part", F.floor(F.col("place") / QUERIES).cast("int")).drop("place")
    base = placed.where("curve = 0").drop("asks", "part")
    parts, spans = 1 + own.count() // QUERIES, 1 + (base.agg(F.max("window")).first()[0] or 0) // SPAN
    limits = bounds(base).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("span", F.floor(F.col("window") / SPAN).cast("int"))
    blocks = own.select("part", "vector", "bar", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))).alias("span"))
    visits = blocks.groupBy("part", "span").cogroup(limits.groupBy("part", "span")).applyInPandas(reachable, "window long, part int")
    visits = materialize(visits, "visits")
    better = search(base.join(visits, "window"), own.join(visits, "part"), k)
    return by_names(merge(first.drop("rank").unionByName(better), k), rows)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
