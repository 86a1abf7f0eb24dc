"""Corpus jobs against brute-force versions, on small rows made up for the tests."""

import gzip
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedloom.llm.language_id import drop_unreadable
from feedloom.llm import decontamination, licenses, near_duplicates, neighbours, packing, repeated_text, ring_shards, web_archive

DOCS = "doc_id long, text string, anchor string, shard int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, edited copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(4)
    base = [sentence(rng, rng.choice([3, 20, 60, 150])) for _ in range(40)]
    shared = sentence(rng, 30)
    edited = []
    for text in base[:20]:
        words = text.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        edited.append(" ".join(words))
    mixed = [f"{sentence(rng, 12)} {shared} {sentence(rng, 12)}" for _ in range(12)]
    return [*base, *base[:5], *edited, *mixed, None, "", " \t ", "one", "ONE", "aaaa" * 90, sentence(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With clashing extra columns, a null id and a repeated row."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[7], None, None), rows[3]], DOCS).repartition(3, "doc_id").cache()


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("exact", [False, True])
def test_near_duplicates_match_all_pairs(docs, exact):
    grouped = near_duplicates.group_near_duplicates(docs, exact).collect()
    sets = [word_sets(r.text) for r in grouped]
    group = list(range(len(grouped)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected, found = defaultdict(set), defaultdict(set)
    for i, r in enumerate(grouped):
        assert r._n == len(sets[i])
        expected[group[i]].add(i)
        found[r._group].add(i)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, found.values()))
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.count() == len(expected) and kept.columns == docs.columns


def test_least_hashes_meet_in_every_linked_pair():
    rng = np.random.default_rng(3)
    for size in [*range(1, 30), 400]:
        one = rng.choice(10_000, size, replace=False)
        # As many elements as a link at exactly 0.75 allows are missing from the other set.
        other = one[: -(-3 * size // 4)]
        sets = [np.sort(x).astype("u8") for x in (one, other)]
        keys, first = near_duplicates.least_hashes(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        assert set(keys[: first[1]]) & set(keys[first[1] :])


@pytest.mark.parametrize("limit", ["PART", "PART_BYTES"])
def test_bucket_parts_cover_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, limit, 3)
    members = spark.range(10).select(F.lit(1).alias("key"), F.col("id").alias("node"), F.lit(10).alias("members"), F.lit(10).alias("bytes"))
    together = defaultdict(set)
    for r in near_duplicates.in_parts(members).collect():
        together[r.low, r.high].add(r.node)
    assert len(together) > 1
    assert all(any({a, b} <= g for g in together.values()) for a in range(10) for b in range(10))


def test_a_common_anchor_is_joined_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        anchor = F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("anchor")
        pieces = spark.range(6000).select(anchor, F.col("id").alias("row"), F.lit(1).cast("long").alias("place"))
        groups = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
        joined = repeated_text.with_anchors(pieces, groups)
        tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count_if(F.col("anchor") == 0).alias("common"), F.count(F.lit(1)).alias("all")).collect()
        assert sum(r["all"] for r in tasks) == 6000 and sum(r.common for r in tasks) == 3000
        assert max(r.common for r in tasks) < 1500
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("many", [2000, 1])
def test_repeated_passages_match_a_scan(docs, monkeypatch, many):
    monkeypatch.setattr(repeated_text, "MANY", many)
    rows = repeated_text.with_repeats(docs).collect()
    seen, expected = set(), Counter()
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        data, covered = (r.text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        expected[r.doc_id, bytes(b for i, b in enumerate(data) if i not in covered)] += 1
    found = Counter((r.doc_id, repeated_text.keep_bytes((r.text or "").encode(), r._spans)) for r in rows)
    assert found == expected
    cut = repeated_text.without_repeats(docs)
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1


def test_repeated_passages_when_files_are_split_anew(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/docs")

    def spans(path):
        return Counter((r.doc_id, r.text, str(r._spans)) for r in repeated_text.with_repeats(spark.read.parquet(path)).collect())

    def stage_and_split_anew(df, label):
        staged = materialize(df, label)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        return staged

    expected, materialize = spans(f"{tmp_path}/docs"), repeated_text.materialize
    monkeypatch.setattr(repeated_text, "materialize", stage_and_split_anew)
    try:
        assert spans(f"{tmp_path}/docs") == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert repeated_text.rereadable(spark.read.parquet(f"{tmp_path}/docs").select("text"))
    assert not repeated_text.rereadable(spark.read.parquet(f"{tmp_path}/docs").where("doc_id > 3"))


def test_decontamination_finds_contained_items(spark, docs, texts):
    items = [(1, texts[60]), (1, texts[60]), (2, " ".join(texts[10].split()[:18])), (3, None), (None, texts[12]), (5, "no such words in any of these texts")]
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id, r.shared) for r in found.collect()}
    expected = set()
    for r in docs.collect():
        for item, text in items:
            q, d = word_sets(text), word_sets(r.text)
            if q and len(q & d) >= 0.75 * len(q):
                expected.add((r.doc_id, item, len(q & d)))
    assert got == expected and len(got) > 3
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.count() == sum(r.doc_id not in {d for d, _, _ in expected} for r in docs.collect())


def test_short_items_are_found_inside_documents(spark):
    texts = ["So the Answer is forty two, he said", "answer", "the answer", "answer the is", "forty", None]
    items = [(1, "ANSWER"), (2, "the answer is"), (3, "the answer is forty"), (4, "is the answer is forty two"), (5, "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 2), (0, 3), (1, 1), (2, 1), (3, 1)]


def test_columns_keep_their_values_whatever_their_names(spark, texts):
    names = ["row", "node", "_row", "_n", "_group", "_path", "_lettered", "_spans", "_kept", "_language", "index", "component"]
    rows = [(i, t, "en" if i % 2 else None, *[f"{n}-{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(1, texts[10])], "item_id long, text string")
    for job in (drop_unreadable, near_duplicates.one_of_each_group, repeated_text.without_repeats, lambda d: decontamination.drop_contaminated(d, items)):
        kept = job(docs)
        assert kept.columns == docs.columns
        found = kept.select("doc_id", *names).collect()
        assert len(found) > 20 and all(r[n] == f"{n}-{r.doc_id}" for r in found for n in names)


def test_licenses_at_all_places(spark):
    # Made-up texts that name licenses.
    rows = [(1, "The MIT License. mit, LICENSE!"), (2, "GNU General Public License, version 3"), (3, "mit"), (4, None), (5, "license mit"), (6, "Licensed under CC BY-NC 4.0; general public. License")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    base = {k: [(p.label, p.word) for p in r.places if p.base] for k, r in found.items()}
    assert base == {1: [("mit", 1), ("mit", 3)], 2: [("gpl", 1)], 3: [], 4: [], 5: [], 6: [("gpl", 7)]}
    assert [found[k].n_words for k in range(1, 7)] == [5, 6, 1, 0, 2, 10]
    assert "cc-by-nc" in {p.label for p in found[6].places}


def test_base_names_equal_a_plain_scan(spark):
    rng = random.Random(9)
    words = ["MIT", "mit", "license", "License", "apache", "general", "public", "the", "gnu", "lesser", "x"]
    texts = [" ".join(rng.choice([w, w + ",", f"({w})"]) for w in rng.choices(words, k=rng.randint(0, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    for r in licenses.scan_licenses(docs).collect():
        own = re.findall("[a-z]+", texts[r.doc_id].lower())
        expected = sorted((i, label) for label, name in names.items() for i in range(len(own)) if own[i : i + len(name.split())] == name.split())
        assert sorted((p.word, p.label) for p in r.places if p.base) == expected


def test_reworded_licenses_are_found(spark):
    full = {t.label: t.text for t in licenses.TEMPLATES if len(t.phrases) > 1}
    changed = {label: f"Made up title {text.replace(' this ', ' the present ').replace(' any ', ' any such ')} The end." for label, text in full.items()}
    broken = {label: " ".join(text.split()[::-1]) for label, text in full.items()}
    docs = spark.createDataFrame([*changed.items(), *((f"not {k}", t) for k, t in broken.items())], "label string, text string")
    keyed = docs.withColumn("doc_id", F.monotonically_increasing_id()).cache()
    names = {r.doc_id: r.label for r in keyed.collect()}
    found = {names[r.doc_id]: {p.label for p in r.places if not p.base} for r in licenses.scan_licenses(keyed).collect()}
    assert len(full) > 8 and all(label in found[label] and label not in found[f"not {label}"] for label in full)


def test_ring_shards_differ_by_one_row(docs):
    keys = docs.select("doc_id", F.length("text").alias("size"))
    rows = ring_shards.place_on_ring(keys, shards=7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_round_trip(docs):
    ranks = packing.read_ranks()
    pieces = packing.pack_documents(docs, ranks, length=64).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for number, own in sequences.items():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end == 64 or number == max(sequences)
    decoder, whole = packing.encoding(ranks), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append((p.start, p.ids))
    longest = max((r for r in docs.collect() if r.doc_id is not None), key=lambda r: len(r.text or ""))
    ids = memoryview(b"".join(part for _, part in sorted(whole[longest.doc_id]))).cast("I").tolist()
    assert ids[-1] == packing.END and decoder.decode(ids[:-1]) == longest.text


def test_web_archive_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, nulls, odd URLs and a repeated row.
    rows = [(1, "http://www.a.example/x?q=1#top", "same"), (2, "https://b.a.example:8080", "same"), (3, None, None), (4, "not a url\n", ""), (5, "http://a.example/é", "önly"), (5, "http://a.example/é", "önly"), (None, "http://c.example", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = web_archive.write_archives(web_archive.with_keepers(pages), f"{tmp_path}/archive")
    index = web_archive.write_index(captures, f"{tmp_path}/index")
    read = web_archive.read_captures(captures, f"{tmp_path}/archive", index).collect()
    assert Counter(r.page_id for r in read) == Counter(r[0] for r in rows)
    by = {r.page_id: r for r in read}
    assert (by[1].record_type, by[1].refers_to, by[1].payload_bytes) == ("revisit", 2, 4)
    assert (by[3].refers_to, by[4].record_type, by[5].payload.decode()) == (4, "response", "önly")
    assert by[2].payload_digest == by[1].payload_digest
    file = captures.first().file
    assert gzip.open(file).read().startswith(b"WARC/1.1\r\n")
    assert web_archive.url_key("http://www.a.example/x#top") == "example,a)/x"


@pytest.mark.parametrize("sizes", [{}, {"WINDOW_ROWS": 16, "QUERIES": 4, "SPAN": 3}])
def test_nearest_is_exact(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(neighbours, name, size)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, [None] + [1.0] * 7)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    for q, x in rows[:301:20]:
        near = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in rows[:301] if i != q)
        assert [got[q, k] for k in range(1, 6)] == [i for _, i in near[:5]]


def test_repeated_vectors_rank_by_id(spark, monkeypatch):
    for name, size in {"WINDOW_ROWS": 37, "QUERIES": 16, "SPAN": 3}.items():
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(5)
    kinds = rng.normal(size=(12, 64))
    rows = [(i, kinds[k].tolist()) for i, k in enumerate(rng.integers(0, 12, 500).tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=30)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q, x in rows[::20]:
        # A running sum adds in order; Python's own `sum` corrects its rounding.
        score = [float(np.cumsum(np.multiply(x, y))[-1]) for _, y in rows]
        assert got[q] == [(i, score[i]) for i in sorted((i for i in range(500) if i != q), key=lambda i: (-score[i], i))[:30]]


def test_curves_alone_find_clustered_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(25, 16))
    vectors = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 20, axis=0) + rng.normal(size=(500, 16)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=5, exact=False, window_rows=40).collect()
    got, hits = defaultdict(dict), 0
    for r in found:
        assert r.vec_id != r.query_id and r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
        got[r.query_id][r["rank"]] = r.score, r.vec_id
    for q in range(0, 500, 10):
        assert sorted(got[q]) == [1, 2, 3, 4, 5] and [got[q][k][0] for k in range(1, 6)] == sorted((s for s, _ in got[q].values()), reverse=True)
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len({i for _, i in got[q].values()} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 250


def test_blocks_of_queries_visit_a_window_once():
    rng = np.random.default_rng(2)
    bars = [-np.inf] * 30 + [1e6] * 20
    asked = pd.DataFrame({"part": 3, "row": range(50), "vec_id": range(50), "vector": list(rng.normal(size=(50, 4))), "bar": bars})
    limits = pd.DataFrame({"window": range(9), "centre": list(rng.normal(size=(9, 4))), "radius": 1.0})
    found = neighbours.reachable(asked, limits)
    assert found["window"].tolist() == list(range(9)) and set(found["part"]) == {3}
    assert neighbours.reachable(asked[30:], limits).empty


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    jobs = [near_duplicates.one_of_each_group(none), repeated_text.without_repeats(none), decontamination.find_items(none, items), licenses.scan_licenses(none), ring_shards.place_on_ring(none), packing.pack_documents(none, packing.read_ranks()), neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [j.count() for j in jobs] == [0] * len(jobs)


def test_digests_of_small_table(spark, small):
    found = repeated_text.repeated_passages(spark, small).where("n_removed = 0").join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id").collect()
    assert all(r.kept_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in found)
    shards = ring_shards.shard_documents(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id").collect()
    assert all(r.text_crc32 == zlib.crc32((r.text or "").encode()) for r in shards)
