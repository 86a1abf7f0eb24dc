"""Ranked lexical search of many queries at once, as blocked matrix products.

A term weighs more the fewer documents hold it, and a document gains less from each further
occurrence and from a term in a long text. Both numbers are whole, so a score is an exact sum
of products. The queries are cut into tiles: some queries and the few thousand terms they use,
numbered compactly. For every tile a task fills a matrix of documents by terms and multiplies
it by the tile's weights in double precision. Each product stays below 2**53, so nothing is
rounded, and sums over several tiles of one query's terms are added as integers.

Each task keeps the best documents of every query with all rules for ties applied, and Spark
ranks what the tasks kept. Two passes read the documents: one counts, one scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.llm.decontamination import item_blocks
from feedloom.llm.staging import documents, in_small_batches, table
from feedloom.llm.text import PUNCTUATION, row_words, slices

# A weight is below 2**17 and an impact below 2**20, so 2**13 products add up to less than 2**53.
TILE_TERMS = 1 << 12
TILE_QUERIES = 256
TILE_DOCUMENTS = 512
IMPACT_SCALE = 1_000_000_000
FOUND = "query long, doc_id long, score long"


@dataclass
class Tile:
    """Queries `queries` and the terms `terms` (both numbers), with a 1 for each term of a query."""

    queries: np.ndarray
    terms: np.ndarray
    uses: np.ndarray


def query_tiles(term: np.ndarray, query: np.ndarray) -> list[Tile]:
    """Tiles over the distinct (term, query) pairs, which are sorted by query."""
    tiles = []
    for low in range(0, int(query.max(initial=-1)) + 1, TILE_QUERIES):
        own = slice(*np.searchsorted(query, (low, low + TILE_QUERIES)))
        terms, column = np.unique(term[own], return_inverse=True)
        for start in range(0, len(terms), TILE_TERMS):
            inside = (column >= start) & (column < start + TILE_TERMS)
            queries, row = np.unique(query[own][inside], return_inverse=True)
            uses = np.zeros((len(queries), len(terms[start : start + TILE_TERMS])))
            uses[row, column[inside] - start] = 1
            tiles.append(Tile(queries, terms[start : start + TILE_TERMS], uses))
    return tiles


def occurrences(words: np.ndarray, first: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of the known terms in each row, sorted by row and term."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = np.flatnonzero(known[at] == words)
    row = np.searchsorted(first, hit, "right") - 1
    pair, count = np.unique(row * len(known) + at[hit], return_counts=True)
    return pair // len(known), pair % len(known), count


def corpus_counts(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, "i8")
        for batch in batches:
            for rows in slices(batch):
                words, first = row_words(rows.column("text"), PUNCTUATION)
                total[:2] += (np.diff(first) > 0).sum(), len(words)
                total[2:] += np.bincount(occurrences(words, first, known)[1], minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": some - 2, "n": total[some]})

    found = dict(map(tuple, docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").toLocalIterator()))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(known))])


def impacts(count: np.ndarray, terms: np.ndarray, n: int, total: int) -> np.ndarray:
    """What `count` occurrences are worth in documents with so many `terms`."""
    sizes, row = np.unique(terms, return_inverse=True)
    # 90 % of a document's size relative to the mean, in whole percent, plus 10.
    length = np.array([10 + 90 * int(s) * n // total for s in sizes], "i8")[row]
    return IMPACT_SCALE * count // (1000 * count + 8 * length)


def best(rows: np.ndarray, limit: int) -> np.ndarray:
    """Of rows (query, null id, document, score): each query's highest scores, equal ones by document."""
    rows = rows[:, np.lexsort((rows[2], rows[1], -rows[3], rows[0]))]
    rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
    return rows[:, rank < limit]


def rank_documents(docs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` best documents for every query: item_id, rank from 1, doc_id and score.

    Queries have item_id and text. Equal scores rank by ascending doc_id, rows without an id
    last. Documents that share no term with a query are not listed, so a query may have fewer
    or no rows; null and empty texts have no terms. A query row given twice counts once;
    repeated documents are ranked each for itself. Other columns are ignored."""
    spark = docs.sparkSession
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(queries):
        words, first = row_words(pa.array([r.text for r in block]), PUNCTUATION)
        known = np.unique(words)
        if not len(known):
            continue
        query, term, _ = occurrences(words, first, known)
        n, total, holders = corpus_counts(docs, known)
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in holders], "f8")
        tiles = query_tiles(term, query)
        size = len(block)

        def score(batches: Iterator[pa.RecordBatch], known=known, n=n, total=total, weight=weight, tiles=tiles, size=size) -> Iterator[pa.RecordBatch]:
            kept, bar = np.zeros((4, 0), "i8"), np.ones(size, "i8")
            for batch in batches:
                for rows in slices(batch):
                    words, first = row_words(rows.column("text"), PUNCTUATION)
                    row, term, count = occurrences(words, first, known)
                    value = impacts(count, np.diff(first)[row], n, total) * weight[term] if len(row) else np.zeros(0)
                    ids = rows.column("doc_id")
                    unnamed, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                    for low in range(0, rows.num_rows, TILE_DOCUMENTS):
                        high = min(rows.num_rows, low + TILE_DOCUMENTS)
                        own = slice(*np.searchsorted(row, (low, high)))
                        scores = np.zeros((size, high - low), "i8")
                        for tile in tiles:
                            column = np.minimum(np.searchsorted(tile.terms, term[own]), len(tile.terms) - 1)
                            used = tile.terms[column] == term[own]
                            dense = np.zeros((len(tile.terms), high - low))
                            dense[column[used], row[own][used] - low] = value[own][used]
                            scores[tile.queries] += (tile.uses @ dense).astype("i8")
                        # Documents equal to the lowest score kept so far may still win by their id.
                        query, at = np.nonzero(scores >= bar[:, None])
                        kept = best(np.hstack((kept, np.stack((query, unnamed[low + at], ids[low + at], scores[query, at])))), limit)
                        full = np.flatnonzero(np.bincount(kept[0], minlength=size) == limit)
                        bar[full] = kept[3][np.searchsorted(kept[0], full, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(kept[2], mask=kept[1] > 0), pa.array(kept[3])], ["query", "doc_id", "score"])

        found = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(score, FOUND).withColumn("part", F.spark_partition_id() % 64)
        order = (F.desc("score"), F.asc_nulls_last("doc_id"))
        for keys in (("query", "part"), ("query",)):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= limit)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], "query long, item_id long")
        ranked = ranked.unionByName(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, folder), table(spark, folder, "benchmark"))
