"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written out in full. A skip-chain conditional random field then
labels the other tokens that hold a digit or an `@`, so that `555-0142` counts as a phone
number where the text gave it as `+1 (017) 555-0142` before. Tokens side by side share a
potential, and so does each token with the next one that ends in the same digits or reads
the same, however far apart. Loopy message passing makes the labels of a document agree.

The field learns its weights from what the patterns find in a bounded sample of documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.staging import documents, in_small_batches
from feedloom.llm.text import slices
from feedloom.llm.training import Weights, adam

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Everything an IP address, card or phone number is written with; patterns run inside such stretches.
NUMBERS = re.compile(r"[0-9+][0-9 .()+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT, SPACE, NO_DIGIT = re.compile("[0-9@]"), re.compile("[ \t-\r]"), re.compile("[^0-9]")

BUCKETS = 1 << 10
FEATURES = 5
ROUNDS = 10


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def octets(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address.split("."))


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def written_out(text: str) -> list[Span]:
    """All spans of the fixed patterns, by start and then kind."""
    found = list(emails(text))
    for part in NUMBERS.finditer(text):
        low, high = part.span()
        found += [("ip", *m.span()) for m in IP.finditer(text, low, high) if octets(m.group())]
        for kind, pattern in (("card", CARD), ("phone", PHONE)):
            for m in pattern.finditer(text, low, high):
                digits = NO_DIGIT.sub("", m.group())
                if 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15:
                    found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def tokens(text: str) -> list[tuple[int, int]]:
    """Stretches between white space that hold a digit or an `@`, without outer punctuation."""
    found, done = [], 0
    while hit := HINT.search(text, done):
        start = hit.start()
        while start > done and not SPACE.match(text[start - 1]):
            start -= 1
        end = SPACE.search(text, hit.end())
        done = end.start() if end else len(text)
        core = text[start:done]
        left = len(core) - len(core.lstrip("\"'.,;:!?*#$%&<>[]{}|"))
        found.append((start + left, start + len(core.rstrip("\"'.,;:!?*#$%&<>[]{}|"))))
    return [(a, b) for a, b in found if a < b]


def shape(token: str) -> str:
    return re.sub(r"[^\W0-9_]+", "a", re.sub("[0-9]", "9", token))


def likeness(token: str) -> str:
    """What tokens have in common that may mean the same: their last seven digits, or all they say."""
    digits = NO_DIGIT.sub("", token)
    return digits[-7:] if len(digits) >= 7 else token.lower()


def bucket(*parts: object) -> int:
    return crc32(repr(parts).encode("utf-8", "surrogatepass")) % BUCKETS


@dataclass
class Graph:
    """Tokens with their features, and edges: pairs of tokens, the first `chain` of them neighbours."""

    features: np.ndarray
    edges: np.ndarray
    chain: int


def graph(texts: list[tuple[str, list[tuple[int, int]]]]) -> Graph:
    features, chain, skip, n = [], [], [], 0
    for text, spots in texts:
        shapes = [shape(text[a:b]) for a, b in spots]
        beside = [not text[x[1] : y[0]].strip(" \t\n") for x, y in zip(spots, spots[1:], strict=False)]
        last: dict[str, int] = {}
        for i, (a, b) in enumerate(spots):
            digits = NO_DIGIT.sub("", text[a:b])
            check = luhn(digits) if 14 <= len(digits) <= 19 else octets(text[a:b]) if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text[a:b]) else None
            word = text[max(0, a - 40) : a].split()[-1:]
            left = shapes[i - 1] if i and beside[i - 1] else None
            right = shapes[i + 1] if i + 1 < len(spots) and beside[i] else None
            features.append([bucket(shapes[i]), bucket(left, "left"), bucket(right, "right"), bucket(word if left is None else None), bucket(check, "check")])
            if left is not None:
                chain.append((n + i - 1, n + i))
            same = likeness(text[a:b])
            if len(same) >= 4:
                if same in last:
                    skip.append((last[same], n + i))
                last[same] = n + i
        n += len(spots)
    return Graph(np.array(features, "i8").reshape(-1, FEATURES), np.array(chain + skip, "i8").reshape(-1, 2), len(chain))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def pass_messages(w: Weights, g: Graph) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every token and of both ends of every edge."""
    own = w["token"][np.arange(FEATURES), g.features].sum(1)
    a, b = g.edges.T
    pair = np.where((np.arange(len(a)) < g.chain)[:, None, None], w["chain"], w["skip"])
    to_a, to_b = np.zeros((2, len(a), own.shape[1]))
    for _ in range(ROUNDS if len(a) else 0):
        belief = own.copy()
        np.add.at(belief, a, to_a)
        np.add.at(belief, b, to_b)
        next_b = log_sum(pair + (belief[a] - to_a)[:, :, None], 1)
        next_a = log_sum(pair + (belief[b] - to_b)[:, None, :], 2)
        to_a, to_b = (0.5 * old + 0.5 * (new - new.mean(1, keepdims=True)) for old, new in ((to_a, next_a), (to_b, next_b)))
    belief = own.copy()
    np.add.at(belief, a, to_a)
    np.add.at(belief, b, to_b)
    both = pair + (belief[a] - to_a)[:, :, None] + (belief[b] - to_b)[:, None, :]
    both = np.exp(both - both.max((1, 2), keepdims=True))
    return np.exp(belief - log_sum(belief, 1)[:, None]), both / both.sum((1, 2), keepdims=True)


def gradient(w: Weights, batch: tuple[Graph, np.ndarray]) -> Weights:
    """Expected minus observed counts, with a pull of all weights to zero."""
    g, label = batch
    single, both = pass_messages(w, g)
    single[np.arange(len(label)), label] -= 1
    both[np.arange(len(g.edges)), label[g.edges[:, 0]], label[g.edges[:, 1]]] -= 1
    out = {"token": np.zeros_like(w["token"]), "chain": both[: g.chain].sum(0), "skip": both[g.chain :].sum(0)}
    for f in range(FEATURES):
        np.add.at(out["token"][f], g.features[:, f], single)
    return {k: v / max(1, len(label)) + 1e-4 * w[k] for k, v in out.items()}


def labels(spots: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """For each token 0, or the kind of the first span that it overlaps, from 1."""
    found, i = [], 0
    for a, b in spots:
        while i < len(spans) and spans[i][2] <= a:
            i += 1
        found.append(1 + KINDS.index(spans[i][0]) if i < len(spans) and spans[i][1] < b else 0)
    return found


def examples(text: str, spots: list[tuple[int, int]]) -> list[int]:
    """Labels to learn from: what a pattern finds, and tokens of four characters or more that are like it."""
    found = labels(spots, written_out(text))
    alike = {same: x for (a, b), x in zip(spots, found, strict=True) if x and len(same := likeness(text[a:b])) >= 4}
    return [x or alike.get(likeness(text[a:b]), 0) for (a, b), x in zip(spots, found, strict=True)]


SAMPLE = "doc_id long, text string"


def train_on(docs: DataFrame, sample: int = 4000, window: int = 300, steps: int = 150) -> Weights:
    """Fit the field to about `sample` documents with a digit or `@`, taking at most `window`
    characters on either side of one place in each. These two bound what reaches the driver."""
    rows = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, sample / max(1, rows.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("personal data")), F.lit(1 << 30)) / float(1 << 30)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                spots = tokens(text)
                middle = spots[crc32(str(doc).encode()) % len(spots)][0] if spots else 0
                parts.append(text[max(0, middle - window) : middle + window])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(parts, pa.string())], ["doc_id", "text"])

    found = in_small_batches(rows.where(draw < share)).mapInArrow(cut, SAMPLE).orderBy("doc_id", "text").collect()
    texts = [(r.text, tokens(r.text)) for r in found]
    label = np.array([x for text, spots in texts for x in examples(text, spots)], "i8")
    kinds = len(KINDS) + 1
    weights = {"token": np.zeros((FEATURES, BUCKETS, kinds)), "chain": np.zeros((kinds, kinds)), "skip": np.zeros((kinds, kinds))}
    return adam(weights, [(graph(texts), label)] * steps, gradient, 0.1) if len(label) else weights


def inferred(weights: Weights, texts: list[str], known: list[list[Span]], least: float) -> list[list[Span]]:
    """Spans that only the field finds, at a probability of `least` or more for every token."""
    spots = [tokens(t) if HINT.search(t) else [] for t in texts]
    if not any(spots):
        return [[] for _ in texts]
    chance, _ = pass_messages(weights, graph(list(zip(texts, spots, strict=True))))
    best, sure = chance.argmax(1), chance.max(1) >= least
    found, i = [], 0
    for text, own, spans in zip(texts, spots, known, strict=True):
        taken, more = labels(own, spans), []
        for (a, b), covered in zip(own, taken, strict=True):
            if best[i] and sure[i] and not covered:
                kind = KINDS[best[i] - 1]
                if more and more[-1][0] == kind and not text[more[-1][2] : a].strip(" \t\n"):
                    more[-1] = (kind, more[-1][1], b)
                else:
                    more.append((kind, a, b))
            i += 1
        found.append(more)
    return found


SPANS = "array<struct<kind: string, start: long, end: long>>"
SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, weights: Weights, least: float = 0.9) -> DataFrame:
    """Per document the spans that patterns find (`written`) and those the field adds (`inferred`).

    Spans have a kind, a start and an exclusive end in code points. Null and empty texts have
    none; repeated rows are read each for itself; other columns are ignored."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                known = [written_out(t) for t in texts]
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans], SPAN) for spans in (known, inferred(weights, texts, known, least))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "written", "inferred"])

    return in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(find, f"doc_id long, written {SPANS}, inferred {SPANS}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data each document holds: counts by kind, a digest of the spans that the
    patterns find, and all spans as kind:start:end."""
    docs = documents(spark, folder)
    found = find_personal_data(docs, train_on(docs))
    place = F.array(*map(F.lit, KINDS))

    def listed(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, F.array_position(place, s.kind), s.end, s.kind)))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("written", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("written")), 256).alias("base_sha256"), listed(F.concat("written", "inferred")).alias("spans"))
