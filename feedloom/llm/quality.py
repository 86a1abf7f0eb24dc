"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Every passage is encoded
from its bytes and words; gated attention, learned from the document labels, weighs the
passages; the weighted representation gives the score. So a page that is half junk is
judged by the half that matters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.staging import documents, lists, table
from feedloom.llm.text import SPACES, slices, split_words, utf8
from feedloom.llm.training import Weights, adam, remainder, sigmoid, spread_sample

PASSAGE = 512
THRESHOLD = 0.7
#: Byte classes: each ASCII punctuation mark for itself, then letters by case, digits, spaces, breaks and others.
KIND = np.zeros(256, "i8")
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
KIND[_marks] = np.arange(len(_marks))
for _i, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), [32], range(9, 14), range(128, 256), [*range(9), *range(14, 32), 127])):
    KIND[list(_bytes)] = len(_marks) + _i
KINDS = len(_marks) + 7
FEATURES = KINDS + 5


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each document's passages begin.

    An empty text is one passage of zeros."""
    data, at = utf8(column)
    size = np.diff(at)
    n = np.maximum(1, -(-size // PASSAGE))
    first = np.concatenate(([0], np.cumsum(n)))
    owner = np.repeat(np.arange(len(size)), size)
    passage = first[owner] + (np.arange(len(data)) - at[owner]) // PASSAGE
    length = np.maximum(1, np.bincount(passage, minlength=first[-1]))
    kinds = np.bincount(passage * KINDS + KIND[data], minlength=first[-1] * KINDS).reshape(-1, KINDS) / length[:, None]
    words = split_words(column, SPACES)
    home = passage[words.start]
    count = np.maximum(1, np.bincount(home, minlength=first[-1]))
    again = np.zeros((2, len(home)))
    for k in (1, 2):
        again[k - 1, k:] = words.hashes[k:] == words.hashes[:-k]
    width = words.end - words.start
    extra = [np.bincount(home, x, first[-1]) / count for x in (*again, width / 16, width > 14, width == 1)]
    return np.hstack((np.sqrt(kinds), np.stack(extra, 1))).astype("f4"), first


def initial(width: int = 24, gate: int = 12, seed: int = 3) -> Weights:
    draw = np.random.default_rng(seed).normal
    sizes = {"e": (FEATURES, width), "eb": (width,), "v": (width, gate), "g": (width, gate), "a": (gate,), "o": (width,), "ob": (1,)}
    return {k: draw(0, 1 / np.sqrt(size[0]), size).astype("f4") * (k not in ("eb", "ob")) for k, size in sizes.items()}


def forward(w: Weights, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document scores, with what their gradient needs."""
    h = np.tanh(x @ w["e"] + w["eb"])
    tanh, gate = np.tanh(h @ w["v"]), sigmoid(h @ w["g"])
    weight = np.exp(np.clip((tanh * gate) @ w["a"], -30, 30))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    weight = weight / np.add.reduceat(weight, first[:-1])[owner]
    z = np.add.reduceat(weight[:, None] * h, first[:-1])
    return sigmoid(z @ w["o"] + w["ob"]), z, weight, h, tanh, gate, owner


def gradient(w: Weights, batch: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Weights:
    """Gradient of the mean cross-entropy. batch: passage features, first passages, labels."""
    x, first, label = batch
    score, z, weight, h, tanh, gate, owner = forward(w, x, first)
    wrong = (score - label) / len(label)
    dz = wrong[:, None] * w["o"]
    pull = (dz[owner] * h).sum(1)
    dlogit = weight * (pull - np.add.reduceat(weight * pull, first[:-1])[owner])
    dtanh = dlogit[:, None] * w["a"] * gate * (1 - tanh * tanh)
    dgate = dlogit[:, None] * w["a"] * tanh * gate * (1 - gate)
    dh = (weight[:, None] * dz[owner] + dtanh @ w["v"].T + dgate @ w["g"].T) * (1 - h * h)
    return {"o": z.T @ wrong, "ob": wrong.sum(keepdims=True), "a": (tanh * gate).T @ dlogit, "v": h.T @ dtanh, "g": h.T @ dgate, "e": x.T @ dh, "eb": dh.sum(0)}


def fit(x: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 1200, bags: int = 256, seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _ in range(steps):
            chosen = rng.integers(len(label), size=min(bags, len(label)))
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
            yield x[rows], np.concatenate(([0], np.cumsum(first[chosen + 1] - first[chosen]))), label[chosen]

    return adam(initial(), batches(), gradient)


def encode(docs: DataFrame) -> DataFrame:
    """Flat passage features of labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                x, first = passages(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("quality"), lists(x.ravel(), first * FEATURES)], ["quality", "features"])

    return docs.select("quality", "text").mapInArrow(run, "quality int, features array<float>")


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> Weights:
    """Fit to about `per_label` documents of each label, none of them held out.

    Sampling evens out the labels; the output bias then takes back their shares."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where((remainder(4) != 2) & F.col("quality").isin(0, 1))
    share = known.agg(F.avg("quality")).first()[0]
    chosen = spread_sample(known, "quality", per_label)
    rows = encode(docs.select("doc_id", "text").join(chosen, "doc_id")).toArrow()
    if not rows.num_rows:
        return initial()
    features = rows.column("features").combine_chunks()
    label = rows.column("quality").to_numpy().astype("f4")
    first = np.asarray(features.offsets) // FEATURES
    weights = fit(features.values.to_numpy().reshape(-1, FEATURES), first - first[0], label)
    drawn = label.mean()
    odds = lambda p: np.log(np.clip(p, 0.01, 0.99) / (1 - np.clip(p, 0.01, 0.99)))
    weights["ob"] = weights["ob"] + np.float32(odds(share) - odds(drawn))
    return weights


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """doc_id and quality score, 0 to 1, of every document.

    Null and empty texts are scored as one empty passage; repeated rows are scored
    alike; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                score = forward(weights, *passages(rows.column("text")))[0]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score.astype("f8"))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from its text alone."""
    docs = documents(spark, folder)
    scored = score_quality(docs, train_on(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
