"""The chain from documents to packed sequences, on rows made up for the test."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))

    item, clean = prose(20), [prose(120) for _ in range(12)]
    near = " ".join(["edited", *clean[1].split()[1:]])
    shared = prose(60)
    texts = [*clean, clean[0], near, f"{prose(30)} {item} {prose(30)}", "12 34 !!", None, f"{prose(40)} {shared}", f"{prose(40)} {shared}"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Gone are the copy, the edited copy, the text with the benchmark item and those without letters.
    assert {r.doc_id for r in packed} == {*range(12), 17, 18}
    size = {i: sum(r.length for r in packed if r.doc_id == i) for i in (17, 18)}
    assert size[18] < 0.7 * size[17]
