"""Packing token streams into fixed-length training sequences: concatenate and cut.

First pass: each task tokenizes its documents and notes running totals. The totals of
the partitions, summed up in order, place every document in one global stream. Second
pass: the stream is cut at multiples of the sequence length; a document that crosses a
cut yields one record on each side. Only the last sequence needs padding."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.llm.staging import documents, in_small_batches, materialize
from feedloom.llm.text import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
STREAM = "doc_id long, ids binary, doc_tokens long, part int, at long"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={"<|endoftext|>": len(table)})


def token_stream(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Ids of each document, ended by id 0, with its place in its partition's stream."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = encoding(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids = [np.append(encoder.encode_to_numpy(t or "", allowed_special="all"), END).astype("<u4") for t in rows.column("text").to_pylist()]
                sizes = np.array([len(x) for x in ids], "i8")
                before = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(sizes), pa.array(np.full(len(ids), part, "i4")), pa.array(before)], ["doc_id", "ids", "doc_tokens", "part", "at"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, STREAM)


def cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents where the global stream passes a multiple of `length`."""
    for batch in batches:
        size, at = (batch.column(c).to_numpy() for c in ("doc_tokens", "at"))
        first, last = at // length, (at + size - 1) // length
        pieces = last - first + 1
        row = np.repeat(np.arange(len(size)), pieces)
        sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        low = np.maximum(sequence * length, at[row])
        high = np.minimum((sequence + 1) * length, (at + size)[row])
        start, ids = low - at[row], batch.column("ids")
        views = [ids[i].as_buffer() for i in range(len(size))]
        cuts = [views[r][4 * s : 4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), (high - low).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(high - low), pa.array([c.to_pybytes() for c in cuts], pa.binary()), pa.array(size[row]), pa.array(sequence), pa.array(low - sequence * length)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 1024) -> DataFrame:
    """One row per piece, with its ids as little-endian unsigned 32-bit numbers.

    Null and empty texts are a lone end id; repeated rows are packed each for itself; an
    empty table gives no pieces. Columns other than doc_id and text are ignored."""
    stream = materialize(token_stream(docs, ranks), "tokens")
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row per partition of the input, so it fits one task and a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(base), "part").select("doc_id", "ids", "doc_tokens", (F.col("at") + F.col("base")).alias("at"))
    return placed.mapInArrow(functools.partial(cut, length), PIECES)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file of a byte-level BPE vocabulary; by default that of $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of all documents, each with a checksum of its ids instead of the ids."""
    return pack_documents(docs, read_ranks()).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack(documents(spark, folder))
