"""Small pieces that the numpy-trained models share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

Weights = dict[str, np.ndarray]


def remainder(n: int) -> Column:
    """crc32 of the document id's text, modulo `n`; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def spread_sample(rows: DataFrame, label: str, per_label: int, most: int = 60_000) -> DataFrame:
    """About `per_label` rows of each label, chosen by a hash of the id, and fewer of each if
    all labels together would give more than `most`. The bound on what a model is fitted to."""
    counts = rows.groupBy(label).count().orderBy(label).collect()
    if not counts:
        return rows.limit(0)
    per_label = max(1, min(per_label, most // len(counts)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share[F.col(label)]).orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id").limit(2 * per_label * len(counts))


def excerpt(text: Column, size: int) -> Column:
    """`size` characters of a text from a place that depends on the document's id."""
    places = F.greatest(F.lit(1), F.char_length(text) - size + 1)
    return F.substring(text, (F.pmod(F.xxhash64("doc_id", F.lit("place")), places) + 1).cast("int"), F.lit(size))


def adam(weights: Weights, batches: Iterable, gradient: Callable[[Weights, object], Weights], rate: float = 0.01) -> Weights:
    """Fit weights in place, one step per batch."""
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step, batch in enumerate(batches, 1):
        for k, g in gradient(weights, batch).items():
            g = np.clip(g, -1, 1)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
