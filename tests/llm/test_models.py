"""The numpy-trained models: gradients against finite differences, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm import language_id, quality
from feedloom.llm.suffix_order import suffix_order


def check_gradient(loss, weights, gradient):
    rng = np.random.default_rng(0)
    for name, w in weights.items():
        for _ in range(4):
            at = tuple(rng.integers(n) for n in w.shape)
            before = w[at]
            w[at] = before + 1e-5
            high = loss()
            w[at] = before - 1e-5
            low = loss()
            w[at] = before
            assert gradient[name][at] == pytest.approx((high - low) / 2e-5, abs=1e-6, rel=1e-3)


def test_backpropagation_through_time():
    rng = np.random.default_rng(1)
    weights = {k: v.astype("f8") for k, v in language_id.initial(3, hidden=4).items()}
    data, language = rng.integers(97, 100, (5, 7)).astype("u1"), rng.integers(0, 3, 5)

    def loss():
        total = 0
        for row, k in zip(data, language, strict=True):
            states = {}
            for way, order in (("f", range(7)), ("b", range(6, -1, -1))):
                h = np.zeros((1, 4))
                for t in order:
                    h = language_id.step(weights["x" + way][row[t : t + 1]], weights["u" + way], h)[0]
                    states[way, t] = h
            for t in range(7):
                p = language_id.softmax(states["f", t] @ weights["of"] + states["b", t] @ weights["ob"] + weights["bias"])
                total -= np.log(p[0, k])
        return total / data.size

    found = language_id.gradient(weights, (data, language))
    used = {k: v for k, v in weights.items() if k[0] != "x"}
    check_gradient(loss, used, found)


def test_attention_gradient():
    rng = np.random.default_rng(2)
    weights = {k: v.astype("f8") for k, v in quality.initial(5, 3).items()}
    x, first, label = rng.normal(size=(9, quality.FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = quality.forward(weights, x, first)[0]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    check_gradient(loss, weights, quality.gradient(weights, (x, first, label)))


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_are_undetermined(spark):
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "12 + 3 !", 0.5), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = language_id.with_language(docs, (["xx"], language_id.initial(1))).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "xx"] and found[0].score == 0


@pytest.mark.parametrize("lang", [None, "und", "xx"])
def test_readable_texts_stay_without_labels(spark, lang):
    rows = [(1, None, lang), (2, "12 + 3 !", lang), (3, "some words", lang), (4, "é", None)]
    kept = language_id.drop_unreadable(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"] and sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    found = quality.document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out and quality is not null")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    scores = quality.forward(quality.initial(), *quality.passages(pa.array([None, "", "a b"])))[0]
    assert scores.shape == (3,) and scores[0] == scores[1]


def test_suffix_order_matches_sorting():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 17, 60, 400):
        for symbols in (1, 2, 5):
            for limit in (3, 1 << 20):
                text = np.append(rng.integers(1, symbols + 1, n), 0)
                assert np.concatenate([*suffix_order(text, limit)]).tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())
