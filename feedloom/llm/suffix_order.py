"""Suffix sorting by induction, with queues that overflow to disk.

Suffixes are split into those smaller (S) and larger (L) than their successor. The
leftmost S suffixes of each run are sorted first, by recursion on the names of the pieces
between them; one ascending pass then induces all L suffixes and one descending pass all
S suffixes. Each pass pops the smallest symbol's queue and pushes the preceding suffixes
to the queues of their own symbols. A symbol's suffixes arrive in order, so first-in
first-out queues by symbol are the priority queue. Their tuples move to an unnamed
temporary file, gone with the task, once they outgrow memory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

IN_MEMORY = 1 << 22


class Queues:
    """One queue of positions per symbol."""

    def __init__(self, symbols: int, limit: int = IN_MEMORY):
        self.chunks: list[list] = [[] for _ in range(symbols)]
        self.held, self.limit, self.file = 0, limit, None

    def push(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for symbol, chunk in zip(symbols[np.concatenate(([0], cuts))].tolist(), np.split(positions, cuts), strict=True) if len(symbols) else ():
            self.chunks[symbol].append(chunk)
        self.held += len(positions)
        if self.held > self.limit:
            self.spill()

    def spill(self) -> None:
        """Move all chunks in memory to the end of the file."""
        self.file = self.file or tempfile.TemporaryFile()
        for own in self.chunks:
            for i, chunk in enumerate(own):
                if isinstance(chunk, np.ndarray):
                    own[i] = (self.file.seek(0, 2), len(chunk))
                    self.file.write(chunk.astype("i8").tobytes())
        self.held = 0

    def read(self, symbol: int, i: int) -> np.ndarray:
        chunk = self.chunks[symbol][i]
        if isinstance(chunk, np.ndarray):
            return chunk
        self.file.seek(chunk[0])
        return np.frombuffer(self.file.read(8 * chunk[1]), "i8")

    def arrivals(self, symbol: int) -> Iterator[np.ndarray]:
        """Positions in order of arrival, with those that arrive meanwhile."""
        i = 0
        while i < len(self.chunks[symbol]):
            waiting = range(i, len(self.chunks[symbol]))
            for run in self.runs(symbol, waiting):
                yield np.concatenate([self.read(symbol, k) for k in run])
            i = waiting.stop

    def backwards(self, symbol: int) -> Iterator[np.ndarray]:
        for run in self.runs(symbol, range(len(self.chunks[symbol]) - 1, -1, -1)):
            yield np.concatenate([self.read(symbol, k)[::-1] for k in run])

    def runs(self, symbol: int, chunks: range) -> Iterator[list[int]]:
        """Neighbouring chunks that together fit memory."""
        run, size = [], 0
        for k in chunks:
            chunk = self.chunks[symbol][k]
            size += len(chunk) if isinstance(chunk, np.ndarray) else chunk[1]
            if run and size > self.limit:
                yield run
                run, size = [], 0
            run.append(k)
        if run:
            yield run


def is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one counts as smaller."""
    step = np.sign(np.diff(text.astype("i8")))
    decided = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(decided[::-1])[::-1]
    return np.append(np.append(step, 1)[following] > 0, True)


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """All positions in suffix order, in chunks, given the leftmost S positions in order."""
    symbols = int(text.max()) + 1
    large, small, start = Queues(symbols, limit), Queues(symbols, limit), Queues(symbols, limit)
    start.push(text[seeds], seeds)

    def preceding(positions: np.ndarray, kind: bool, to: Queues) -> None:
        before = positions[positions > 0] - 1
        before = before[smaller[before] == kind]
        to.push(text[before], before)

    for symbol in range(symbols):
        for queue in (large, start):
            for positions in queue.arrivals(symbol):
                preceding(positions, False, large)
    for symbol in range(symbols - 1, -1, -1):
        if symbol == text[-1]:
            small.push(text[-1:], np.array([len(text) - 1]))
        for positions in small.arrivals(symbol):
            preceding(positions, True, small)
        for positions in large.backwards(symbol):
            preceding(positions, True, small)
    for symbol in range(symbols):
        yield from large.arrivals(symbol)
        yield from small.backwards(symbol)


def name_pieces(text: np.ndarray, lefts: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Names, from 0, of the pieces from each leftmost S position to the next, in text order.

    `ordered` has the positions sorted by piece; equal neighbours share a name."""
    length = np.diff(np.append(lefts, len(text) - 1)) + 1
    size = length[np.searchsorted(lefts, ordered)]
    a, b = ordered[:-1], ordered[1:]
    same = size[:-1] == size[1:]
    alive, k = np.flatnonzero(same), 0
    while len(alive):
        equal = text[a[alive] + k] == text[b[alive] + k]
        same[alive[~equal]] = False
        k += 1
        alive = alive[equal & (size[alive] > k)]
    names = np.zeros(len(lefts), "i8")
    names[np.searchsorted(lefts, ordered)] = np.concatenate(([0], np.cumsum(~same)))
    return names


def double(names: np.ndarray) -> np.ndarray:
    """Suffix order of a reduced text that fits memory, by doubling the compared length."""
    rank, step = names + 1, 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-step] = rank[step:]
        key = rank * (len(rank) + 2) + follow
        order = np.argsort(key, kind="stable")
        rank = np.zeros_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0))) + 1
        step *= 2
        if rank.max() == len(rank) or step >= len(rank):
            return order


def suffix_order(text: np.ndarray, limit: int = IN_MEMORY) -> Iterator[np.ndarray]:
    """Positions of all suffixes in order, in chunks.

    The last symbol must be the only 0. The recursion ends when a reduced text has at most
    `limit` symbols."""
    smaller = is_smaller(text)
    lefts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lefts) > 1:
        marked = np.zeros(len(text), bool)
        marked[lefts] = True
        ordered = np.concatenate([p[marked[p]] for p in induce(text, smaller, lefts, limit)])
        names = name_pieces(text, lefts, ordered)
        if len(names) > limit:
            lefts = lefts[np.concatenate([*suffix_order(np.append(names[:-1] + 1, 0), limit)])]
        else:
            lefts = lefts[double(names)]
    yield from induce(text, smaller, lefts, limit)
