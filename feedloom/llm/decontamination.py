"""Benchmark items inside training documents, by size-partitioned MinHash containment.

An item counts as contained when at least `share` of its distinct five-word shingles
stand in a document. Items are partitioned by size. An item of q shingles, of which c
must be shared, is sketched by its q - c + 1 smallest shingle hashes: a document that
misses all of these misses too many, so no contained item is overlooked, however long
the document. Documents with fewer than c shingles skip the partition. Candidates are
then verified by counting all their shared shingles.

Items of fewer words than a shingle are looked up among the runs of as many words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.staging import documents, in_small_batches, table
from feedloom.llm.text import SPACES, distinct_shingles, row_words, shingle_sets, short_runs, slices, split_words

BLOCK_BYTES = 16 << 20
MATCHES = "doc_id long, item_id long, shared long, item_shingles long, containment double"


@dataclass
class SizeClass:
    """Items of similar size: sketches and full sets as (hash, item) pairs sorted by hash.
    `words` is the length of items that are shorter than a shingle, else 0."""

    words: int
    least: int
    sketch: tuple[np.ndarray, np.ndarray]
    full: tuple[np.ndarray, np.ndarray]


def size_classes(texts: list[str | None], share: float, width: int) -> tuple[list[SizeClass], np.ndarray, np.ndarray]:
    """Size classes by powers of two, and by words below a shingle; sizes and required overlaps by item."""
    hashes, first = shingle_sets(pa.array(texts, pa.string()), width)
    sizes = np.diff(first)
    needed = np.ceil(sizes * share - 1e-9).astype("i8")
    item = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.arange(len(hashes)) - first[item]
    words = np.diff(row_words(pa.array(texts, pa.string()), SPACES)[1])
    level = np.where(words < width, -words, np.frexp(sizes.astype("f8"))[1])
    classes = []
    for k in np.unique(level[sizes > 0]):
        pairs = []
        for chosen in ((level[item] == k) & (rank < (sizes - needed + 1)[item]), level[item] == k):
            order = np.argsort(hashes[chosen], kind="stable")
            pairs.append((hashes[chosen][order], item[chosen][order]))
        classes.append(SizeClass(max(0, -int(k)), int(needed[(level == k) & (sizes > 0)].min()), *pairs))
    return classes, sizes, needed


def hits(table_: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, owner: np.ndarray, items: int) -> np.ndarray:
    """owner * items + item for every pair of equal hashes."""
    low, high = (np.searchsorted(table_[0], hashes, side) for side in ("left", "right"))
    n = high - low
    at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.repeat(owner, n) * items + table_[1][at]


def contained(column: pa.Array, classes: list[SizeClass], sizes: np.ndarray, needed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, items and shared shingles of all containments in a slice."""
    words = split_words(column, SPACES)
    hashes, first = distinct_shingles(words, width)
    owner, own = np.repeat(np.arange(len(first) - 1), np.diff(first)), np.diff(first)
    found = []
    for c in classes:
        if c.words:
            pair = np.unique(hits(c.full, *short_runs(words, c.words), len(sizes)))
            found.append((pair, np.ones_like(pair)))
            continue
        large = own[owner] >= c.least
        candidates = np.unique(hits(c.sketch, hashes[large], owner[large], len(sizes)))
        if not len(candidates):
            continue
        likely = np.isin(owner, candidates // len(sizes))
        pair, shared = np.unique(hits(c.full, hashes[likely], owner[likely], len(sizes)), return_counts=True)
        real = np.isin(pair, candidates) & (shared >= needed[pair % len(sizes)])
        found.append((pair[real], shared[real]))
    pair, shared = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, "i8"), np.zeros(0, "i8"))
    return pair // len(sizes), pair % len(sizes), shared


def item_blocks(items: DataFrame) -> Iterator[list]:
    """The benchmark in blocks of about BLOCK_BYTES of text, so what tasks hold is bounded."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for b in range(blocks):
        if rows := items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect():
            yield rows


def find_items(docs: DataFrame, items: DataFrame, share: float = 0.75, width: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Null and empty texts on either side match nothing; items shorter than `width`
    words match wherever their words stand in a row. Repeated documents match each for itself, repeated items
    once. Other columns are ignored."""
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for block in item_blocks(items):
        keys, sketches = np.array([r.item_id if r.item_id is not None else -1 for r in block]), size_classes([r.text for r in block], share, width)
        unnamed = np.array([r.item_id is None for r in block])

        def match(batches: Iterator[pa.RecordBatch], keys=keys, sketches=sketches, unnamed=unnamed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    doc, item, shared = contained(rows.column("text"), *sketches, width)
                    size = sketches[1][item]
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(doc)), pa.array(keys[item], mask=unnamed[item]), pa.array(shared), pa.array(size), pa.array(shared / size)], ["doc_id", "item_id", "shared", "item_shingles", "containment"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, MATCHES))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.75, width: int = 5) -> DataFrame:
    """Documents that contain no benchmark item, with all their columns."""
    for block in item_blocks(items):
        sketches = size_classes([r.text for r in block], share, width)

        def keep(batches: Iterator[pa.RecordBatch], sketches=sketches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    clean = np.ones(rows.num_rows, bool)
                    clean[contained(rows.column("text"), *sketches, width)[0]] = False
                    yield rows.filter(pa.array(clean))

        docs = in_small_batches(docs).mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_items(documents(spark, folder), table(spark, folder, "benchmark"))
