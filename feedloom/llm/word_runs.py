"""Periodic runs of words: places where a text repeats the same few words over and over.

A run is a stretch in which words `period` apart are identical, at least four periods and
six words long, and as long as it can be. Periods are handled by octave, 2**k up to
2**(k+1). For each octave the words are cut into overlapping tiles, and every tile is
solved by itself: a run holds a whole block of 2**k words that returns one period later,
so blocks are compared with what follows them, and each match is extended to both sides of
the block boundary as far as words agree. What tiles find are fragments of runs. Spark
shuffles them by document and period and stitches those that overlap.

Words are compared by 64-bit hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedloom.llm.staging import in_small_batches, materialize
from feedloom.llm.text import SPACES, mix, row_words, slices

REPEATS = 4
LEAST_WORDS = 6
TILE_WORDS = 1 << 18
_JOIN = np.uint64(0x9FB21C651E98DF25)

FRAGMENTS = "fragments array<struct<period: long, begin: long, end: long>>"
FRAGMENT = pa.list_(pa.struct([("period", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())]))


def names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all stretches of 1, 2, 4, ... words, up to the longest document's size."""
    levels = [words]
    while 2 << (len(levels) - 1) <= min(longest, len(words)):
        half, width = levels[-1], 1 << (len(levels) - 1)
        levels.append(mix(half[:-width] * _JOIN + half[width:]))
    return levels


def agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words agree from positions `a` and `b` on (way 1), or before them (way -1)."""
    a, b = a.copy(), b.copy()
    total = np.zeros(len(a), "i8")
    for k in range(len(levels) - 1, -1, -1):
        width, level = 1 << k, levels[k]
        for _ in range(2 if k == len(levels) - 1 else 1):
            low, high = (a, b) if way > 0 else (a - width, b - width)
            inside = (low >= 0) & (high < len(level))
            same = inside & (level[np.where(inside, low, 0)] == level[np.where(inside, high, 0)])
            step = np.where(same, width, 0)
            a, b, total = a + way * step, b + way * step, total + step
    return total


def shorter_period(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, octave: int) -> np.ndarray:
    """Whether the words from `at` on repeat after a proper divisor of `period` already."""
    found, level, block = np.zeros(len(at), bool), levels[octave], 1 << octave
    rest, prime = period.copy(), 2
    while (rest > 1).any():
        if prime * prime > rest.max():
            # What is left of each number is one or a prime.
            divisor, some = rest, rest > 1
            rest = np.ones_like(rest)
        else:
            some = rest % prime == 0
            divisor = np.where(some, prime, 1)
            while (again := rest % prime == 0).any():
                rest = np.where(again, rest // prime, rest)
            prime += 1
        i = np.flatnonzero(some & ~found)
        start, shift = at[i], (period // divisor)[i]
        last = start + period[i] - block
        found[i] = (level[start] == level[start + shift]) & (level[last] == level[last + shift])
    return found


def octave_fragments(levels: list[np.ndarray], low: np.ndarray, high: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, begin, end) of all stretches in a tile that agree with what stands one period
    later, for periods of one octave. `low` and `high` bound each word's document."""
    level, block = levels[octave], 1 << octave
    rows = -(-len(level) // block)
    table = np.pad(level, (0, rows * block - len(level))).reshape(rows, block)
    start = np.arange(rows - 1) * block
    room = high[start] - start - block
    same = (table[1:] == table[:-1, :1]) & (np.arange(block, 2 * block) <= room[:, None])
    # A block that follows a matching one belongs to the same stretch.
    first = same.copy()
    first[1:] &= ~(same[:-1] & (low[start[1:]] <= start[:-1])[:, None])
    row, shift = np.nonzero(first)
    at, period = row * block, shift + block
    prime = ~shorter_period(levels, at, period, octave)
    at, period = at[prime], period[prime]
    begin = at - np.minimum(agreement(levels, at, at + period, -1), at - low[at])
    end = at + np.minimum(agreement(levels, at, at + period, 1), high[at] - at - period)
    return period, begin, end


def fragments(words: np.ndarray, first: np.ndarray, tile: int = TILE_WORDS) -> np.ndarray:
    """Rows (document, period, begin, end) of run fragments; positions count from the
    document's first word. Document d has the words from first[d] to first[d + 1]."""
    counts = np.diff(first)
    longest = int(counts.max(initial=0))
    low, high = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    found, done, octave = [np.zeros((0, 4), "i8")], 0, 0
    while REPEATS << done <= longest:
        # Octaves that fit the same tiles share them.
        size = max(tile, 16 << done)
        while REPEATS << octave <= longest and 16 << octave <= size:
            octave += 1
        overlap = 8 << (octave - 1)
        for start in range(0, max(1, len(words) - overlap), size):
            stop = min(len(words), start + size + overlap)
            levels = names(words[start:stop], longest)
            bounds = np.maximum(low[start:stop] - start, 0), np.minimum(high[start:stop], stop) - start
            for k in range(done, min(octave, len(levels))):
                period, begin, end = octave_fragments(levels, *bounds, k)
                owner = np.searchsorted(first, begin + start, "right") - 1
                cut = (begin + start > first[owner]) & (begin == 0) | (end + period + start < first[owner + 1]) & (end + period == stop - start)
                keep = cut | (end - begin + period >= np.maximum(LEAST_WORDS, REPEATS * period))
                found.append(np.stack((owner, period, begin + start - first[owner], end + start - first[owner]), 1)[keep])
        done = octave
    return np.unique(np.concatenate(found), axis=0)


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


SCANNED = f"row long, doc_id long, text string, plain string, {FRAGMENTS}"


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of each text. Texts with any are passed on; the others' digest is final."""
    for batch in batches:
        for rows in slices(batch):
            found = fragments(*row_words(rows.column("text"), SPACES, lower=False))
            at = np.searchsorted(found[:, 0], np.arange(rows.num_rows + 1))
            texts = rows.column("text").to_pylist()
            some = np.diff(at) > 0
            plain = [None if s else digest((t or "").encode().split()) for t, s in zip(texts, some, strict=True)]
            structs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["period", "begin", "end"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("doc_id"), pa.array([t if s else None for t, s in zip(texts, some, strict=True)], pa.string()),
                 pa.array(plain, pa.string()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), structs).cast(FRAGMENT)],
                ["row", "doc_id", "text", "plain", "fragments"])


def stitch(parts: DataFrame) -> DataFrame:
    """Whole runs (row, start, length, period) from fragments (row, period, begin, end)."""
    order = Window.partitionBy("row", "period").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("opens", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int"))
    joined = starts.withColumn("run", F.sum("opens").over(order)).groupBy("row", "period", "run").agg(F.min("begin").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return joined.select("row", "start", length.alias("length"), "period").where(
        F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each text without the words that only repeat a run's first period."""
    for batch in batches:
        kept = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = text.encode().split()
            change = np.zeros(len(words) + 1, "i8")
            for r in runs or ():
                change[r["start"] + r["period"]] += 1
                change[r["start"] + r["length"]] -= 1
            kept.append(digest(list(compress(words, np.cumsum(change[:-1]) == 0))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed_sha256"])


RUNS = "runs array<struct<start: long, period: long, length: long>>"


def find_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs (start, period and length in words, by start and period) and the
    SHA-256 of its text with each run cut to one period, words joined by one space.

    Words are what white space separates. Null and empty texts have no runs and the digest of
    an empty text. Repeated rows are handled each for itself; other columns are ignored."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = materialize(in_small_batches(rows).mapInArrow(scan, SCANNED), "run-fragments")
    parts = scanned.select("row", F.explode("fragments").alias("f")).select("row", "f.*")
    runs = stitch(parts).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    repetitive = scanned.where("text IS NOT NULL").select("row", "doc_id", "text").join(runs, "row", "left").drop("row")
    plain = scanned.where("text IS NULL").select("doc_id", F.lit(None).cast("array<struct<start: long, period: long, length: long>>").alias("runs"), F.col("plain").alias("collapsed_sha256"))
    found = repetitive.mapInArrow(collapse, f"doc_id long, {RUNS}, collapsed_sha256 string").unionByName(plain)
    return found.withColumn("runs", F.coalesce("runs", F.array().cast("array<struct<start: long, period: long, length: long>>")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the longest one (the first of equals), and digests
    of the list of runs and of the collapsed text. Without runs the longest one is null."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("short"))))
    found = find_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.back"), F.col("longest.length"), -F.col("longest.short")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"), "collapsed_sha256")
