"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes in both directions and gives every byte
position a probability for each language; a document's probabilities are the mean over
its positions. It is trained in numpy by backpropagation through time, on windows from
a bounded sample of labelled documents, and then reads every byte of every text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.staging import documents, in_small_batches, sheltered
from feedloom.llm.text import slices, utf8
from feedloom.llm.training import Weights, adam, excerpt, remainder, sigmoid, spread_sample

WINDOW = 64
HIDDEN = 8
LANES = 4096
UNKNOWN = "und"


def initial(languages: int, hidden: int = HIDDEN, seed: int = 7) -> Weights:
    """For both directions: a row of gate inputs for each byte, recurrent and output weights."""
    draw = np.random.default_rng(seed).normal
    sizes = {"x": (256, 3 * hidden), "u": (hidden, 3 * hidden), "o": (hidden, languages)}
    weights = {f"{k}{way}": draw(0, 0.3, size).astype("f4") for way in "fb" for k, size in sizes.items()}
    return weights | {"bias": np.zeros(languages, "f4")}


def step(x: np.ndarray, u: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated recurrent unit; returns the new state and what its gradient needs."""
    n = h.shape[1]
    inner = h @ u
    gates = sigmoid(x[:, : 2 * n] + inner[:, : 2 * n])
    update, reset = gates[:, :n], gates[:, n:]
    new = np.tanh(x[:, 2 * n :] + reset * inner[:, 2 * n :])
    return new + update * (h - new), update, reset, new, inner[:, 2 * n :]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def gradient(w: Weights, batch: tuple[np.ndarray, np.ndarray]) -> Weights:
    """Gradient of the mean cross-entropy over all positions. batch: bytes (lanes, window) and languages."""
    data, language = batch
    lanes, length = data.shape
    hidden = w["uf"].shape[0]
    kept: dict[str, list] = {"f": [], "b": []}
    states = {}
    for way, times in (("f", range(length)), ("b", range(length - 1, -1, -1))):
        h = np.zeros((lanes, hidden), w["bias"].dtype)
        states[way] = np.zeros((length, lanes, hidden), h.dtype)
        for t in times:
            before = h
            h, *rest = step(w["x" + way][data[:, t]], w["u" + way], h)
            kept[way].append((t, before, *rest))
            states[way][t] = h
    wrong = softmax(states["f"] @ w["of"] + states["b"] @ w["ob"] + w["bias"])
    wrong[:, np.arange(lanes), language] -= 1
    wrong /= lanes * length
    found = {"bias": wrong.sum((0, 1))}
    for way in "fb":
        u, back = w["u" + way], 0
        found["o" + way] = np.einsum("tlh,tlk->hk", states[way], wrong)
        gx, gu = np.zeros_like(w["x" + way]), np.zeros_like(u)
        for t, before, update, reset, new, inner in reversed(kept[way]):
            dh = wrong[t] @ w["o" + way].T + back
            dnew = dh * (1 - update) * (1 - new * new)
            dupdate = dh * (before - new) * update * (1 - update)
            dreset = dnew * inner * reset * (1 - reset)
            np.add.at(gx, data[:, t], np.hstack((dupdate, dreset, dnew)))
            through = np.hstack((dupdate, dreset, dnew * reset))
            gu += before.T @ through
            back = dh * update + through @ u.T
        found["x" + way], found["u" + way] = gx, gu
    return found


def read(w: Weights, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sum over each window's positions of their language probabilities."""
    hidden, total = w["uf"].shape[0], np.zeros((len(start), len(w["bias"])), "f4")
    for low in range(0, len(start), LANES):
        at, n = start[low : low + LANES], size[low : low + LANES]
        length = int(n.max())
        lanes = data[np.minimum(at[:, None] + np.arange(length), len(data) - 1)].T.copy()
        h, forward = np.zeros((len(at), hidden), "f4"), []
        for t in range(length):
            h = step(w["xf"][lanes[t]], w["uf"], h)[0]
            forward.append(h @ w["of"] + w["bias"])
        h, sums = np.zeros((len(at), hidden), "f4"), np.zeros((len(at), len(w["bias"])), "f4")
        for t in range(length - 1, -1, -1):
            inside = (n > t).astype("f4")[:, None]
            h = step(w["xb"][lanes[t]], w["ub"], h)[0] * inside
            chance = np.exp(np.clip(forward[t] + h @ w["ob"], -30, 30))
            sums += chance * (inside / chance.sum(1, keepdims=True))
        total[low : low + LANES] = sums
    return total


def document_probabilities(w: Weights, column: pa.Array, window: int = WINDOW) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zeros for an empty text."""
    data, at = utf8(column)
    size = np.diff(at)
    windows = -(-size // window)
    owner = np.repeat(np.arange(len(size)), windows)
    start = at[owner] + window * (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
    sums = read(w, data, start, np.minimum(window, at[owner + 1] - start)) if len(owner) else np.zeros((0, len(w["bias"])))
    pooled = np.stack([np.bincount(owner, sums[:, k], len(size)) for k in range(len(w["bias"]))], 1)
    return pooled / np.maximum(size, 1)[:, None]


def fit(texts: list[str], languages: list[str], steps: int = 500, lanes: int = 192, seed: int = 11) -> tuple[list[str], Weights]:
    """Train on random windows of labelled texts, drawn evenly over the languages."""
    names = sorted(set(languages))
    data = [np.frombuffer(t.encode(), "u1") for t in texts]
    groups = [[d for d, name in zip(data, languages, strict=True) if name == n and len(d) >= WINDOW] or [np.resize(d, WINDOW) for d, name in zip(data, languages, strict=True) if name == n] for n in names]
    rng = np.random.default_rng(seed)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(steps):
            chosen = rng.integers(len(names), size=lanes)
            rows = [groups[g][rng.integers(len(groups[g]))] for g in chosen]
            starts = [rng.integers(len(r) - WINDOW + 1) for r in rows]
            yield np.stack([r[s : s + WINDOW] for r, s in zip(rows, starts, strict=True)]), chosen

    return names, adam(initial(len(names)), batches(), gradient)


def train_on(docs: DataFrame, per_language: int = 300, size: int = 4000) -> tuple[list[str], Weights]:
    """Fit to `size` characters of about `per_language` documents of each language, none of them
    held out."""
    known = docs.select("doc_id", excerpt(F.col("text"), size).alias("text"), "lang").where((remainder(3) != 1) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = spread_sample(known, "lang", per_language).collect()
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else ([UNKNOWN], initial(1))


def with_language(docs: DataFrame, model: tuple[list[str], Weights], label_as: str = "lang_pred", score_as: str = "score") -> DataFrame:
    """Add the language and its probability to rows with a text, keeping all their columns.

    Null texts and texts without a letter are `und` with score 0. Columns of these names
    are replaced; repeated rows are labelled alike."""
    languages, weights = model
    docs = in_small_batches(docs).drop(label_as, score_as)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = docs.withColumn(label_as, F.lit("")).withColumn(score_as, F.lit(0.0)).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                chance = document_probabilities(weights, rows.column("text"))
                best, some = chance.argmax(1), rows.column(rows.num_columns - 1).to_numpy(zero_copy_only=False)
                label = pa.array([languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)])
                score = np.where(some, np.clip(chance.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], label, pa.array(score, pa.float64())], schema.names)

    return docs.withColumn("_lettered", lettered).mapInArrow(label, schema)


@sheltered
def drop_unreadable(docs: DataFrame) -> DataFrame:
    """Documents in a known language, with all their columns; those labelled `und` go.

    The network answers with a language it has learned, however uncertain it is. So only texts
    without a letter go, and those it takes for rows that `docs` itself labels `und`. If no row
    to learn from names a language, every text with a letter stays."""
    model = train_on(docs)
    if model[0] == [UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = with_language(docs, model, "_language", "_certainty")
    return labelled.where(F.col("_language") != UNKNOWN).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text alone."""
    docs = documents(spark, folder)
    labelled = with_language(docs.select("doc_id", "text"), train_on(docs))
    return labelled.select("doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
