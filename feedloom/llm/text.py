"""Vectorised views of text columns for Arrow tasks: UTF-8 bytes, words and hashes.

A text column is handled as one byte array plus document offsets, so splitting and
hashing words costs a few array passes instead of a Python loop. Slices of a few
megabytes keep memory flat; one longer document forms a slice of its own."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WEIGHTS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], "u8")
_powers: dict[str, np.ndarray] = {}

#: Bytes between words: white space, or everything but ASCII digits, letters and non-ASCII.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype="u1")
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows, from 0) of a string column; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, "i8")[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, "i8")
    raw = np.frombuffer(data, "u1") if data else np.zeros(0, "u1")
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text each."""
    _, at = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _steps(n: int) -> dict[str, np.ndarray]:
    found = {"up": np.full(n, _BASE), "down": np.full(n, _INVERSE)}
    for steps in found.values():
        steps[0] = 1
        np.multiply.accumulate(steps, out=steps)
    return found


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if not _powers:
        _powers.update(_steps(SLICE_BYTES * 2))
    # Longer tables, for a single very long text, aren't kept.
    kept = _powers if n < SLICE_BYTES * 2 else _steps(n + 1)
    return kept["up"], kept["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which `span_hash` takes the hash of any span."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype("u8"))


def rolling_hash(sums: np.ndarray, width: int) -> np.ndarray:
    """`span_hash` of the spans of `width` bytes at every position."""
    _, down = powers(len(sums))
    return mix((sums[width:] - sums[:-width]) * down[: len(sums) - width] + np.uint64(width))


@dataclass
class Words:
    """Words of a slice: byte spans, 64-bit hashes, and for each document where its words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(column: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """Lower-case A-Z, unless `lower` is off, and split every document at runs of separator bytes."""
    data, at = utf8(column)
    data = LOWER[data] if lower else data
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(data) else inside
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, span_hash(prefix_hash(data), start, end), np.searchsorted(start, at))


def row_words(column: pa.Array, separators: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each row's words begin (one more than rows).
    A single long text is split piece by piece, so only its hashes grow with it."""
    data, _ = utf8(column)
    if len(column) != 1 or len(data) <= 2 * SLICE_BYTES:
        words = split_words(column, separators, lower)
        return words.hashes, words.first
    cuts = [0]
    while cuts[-1] < len(data):
        stop = cuts[-1] + SLICE_BYTES
        while stop < len(data) and not separators[data[stop]]:
            stop += 1
        cuts.append(min(stop, len(data)))
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(np.array(cuts, "i8")), pa.py_buffer(np.ascontiguousarray(data)))
    hashes = np.concatenate([split_words(pieces.slice(i, 1), separators, lower).hashes for i in range(len(pieces))])
    return hashes, np.array([0, len(hashes)])


def word_hashes(words: list[str]) -> np.ndarray:
    """The hashes `split_words` gives single words."""
    if not words:
        return np.zeros(0, "u8")
    found = split_words(pa.array(words), np.zeros(256, bool))
    return found.hashes


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words and their documents; a shorter document is one
    run as a whole, one without words has none."""
    n = len(words.hashes)
    document = np.repeat(np.arange(len(words.counts)), words.counts)
    runs = np.zeros(max(0, n - width + 1), "u8")
    for k in range(width):
        runs += words.hashes[k : k + len(runs)] * _WEIGHTS[k]
    whole = document[: len(runs)] == document[width - 1 :] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    extra = np.zeros(len(short), "u8")
    for i, d in enumerate(short):
        own = words.hashes[words.first[d] : words.first[d + 1]]
        extra[i] = (own * _WEIGHTS[: len(own)]).sum(dtype="u8") + np.uint64(len(own))
    return mix(np.concatenate((runs[whole], extra))), np.concatenate((document[: len(runs)][whole], short))


def short_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words, as `shingles` gives them to a text of just these
    words, and their documents. For lengths below a shingle's."""
    n = max(0, len(words.hashes) - length + 1)
    runs = np.full(n, length, "u8")
    for k in range(length):
        runs += words.hashes[k : k + n] * _WEIGHTS[k]
    document = np.repeat(np.arange(len(words.counts)), words.counts)
    whole = document[:n] == document[length - 1 :][:n]
    return mix(runs[whole]), document[:n][whole]


def distinct_shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each document's set of shingles, sorted by document and hash, with set offsets."""
    hashes, document = shingles(words, width)
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    hashes, document = hashes[keep], document[keep]
    return hashes, np.searchsorted(document, np.arange(len(words.counts) + 1))


def shingle_sets(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """`distinct_shingles` of a whole column split at spaces, worked out slice by slice."""
    rows = pa.RecordBatch.from_arrays([column], ["text"])
    found = [distinct_shingles(split_words(part.column("text"), SPACES), width) for part in slices(rows)]
    sizes = np.concatenate([np.zeros(1, "i8"), *[np.diff(first) for _, first in found]])
    return np.concatenate([np.zeros(0, "u8"), *[hashes for hashes, _ in found]]), np.cumsum(sizes)
