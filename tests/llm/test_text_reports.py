"""Word runs, ranked search and personal data, each against a plain version of the same rules."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.llm.lexical_search import rank_documents
from feedloom.llm.personal_data import KINDS, find_personal_data, inferred, train_on, written_out
from feedloom.llm.text import SPACES, row_words
from feedloom.llm.word_runs import find_runs, fragments, run_report

DOCS = "doc_id long, text string, row string, rank string, fragments int, score string, query string"


def table(spark, texts):
    """Documents 1, 2, ... with columns named like those the jobs use themselves."""
    return spark.createDataFrame([(i, t, "r", "k", 7, "s", "q") for i, t in enumerate(texts, 1)], DOCS).repartition(3)


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            run = words[i : i + length]
            if length >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, q, length))
            i = j + 1
    return sorted(found)


@pytest.fixture(scope="module")
def repetitive():
    """Invented texts of few words, with repeated stretches of many periods."""
    rng, texts = random.Random(3), [None, "", "  ", "one", "a a a a a", "b b b b b b", "A a A a a A", "x y " * 900 + "z " + "x y " * 40]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            period = [rng.choice("uvwÄ") * rng.randint(1, 2) for _ in range(rng.randint(1, 30))]
            words += (period * rng.randint(1, 9))[: rng.randint(1, 150)]
        texts.append("\n".join(words))
    return [*texts, texts[-1]]


def test_runs_equal_those_found_word_by_word(spark, repetitive):
    found = {r.doc_id: r for r in find_runs(table(spark, repetitive)).collect()}
    assert len(found) == len(repetitive)
    for i, text in enumerate(repetitive, 1):
        words = (text or "").split()
        expected = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == expected
        dropped = {w for start, period, length in expected for w in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_runs_across_tiles_are_found_in_overlapping_fragments(repetitive):
    import pyarrow as pa

    words, first = row_words(pa.array(repetitive), SPACES, lower=False)
    whole, tiled = fragments(words, first), fragments(words, first, tile=32)
    assert len(tiled) > len(whole)
    for document, period, begin, end in whole.tolist():
        parts = sorted((b, e) for d, p, b, e in tiled.tolist() if (d, p) == (document, period) and begin <= b and e <= end)
        reached = begin
        for b, e in parts:
            assert b <= reached
            reached = max(reached, e)
        assert reached == end


def test_run_report_names_the_longest_run(spark):
    rows = {r.doc_id: r for r in run_report(table(spark, ["go " * 7 + "up down " * 4, "calm", None])).collect()}
    assert rows[1][1:6] == (2, 7, 8, 2, 4000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,7,1\n7,8,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"go up down").hexdigest()
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(table(spark, ["x"]).limit(0)).count() == 0


def plain_ranking(texts, items, limit):
    def terms(text):
        return [t.lower() for t in re.findall(r"[0-9A-Za-zé]+", text or "")]

    held = {i: Counter(terms(t)) for i, t in enumerate(texts, 1) if terms(t)}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    for item, text in items:
        scores = []
        for i, c in held.items():
            length = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(terms(text)) if t in c)
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1))


def test_ranking_equals_scores_of_all_documents(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["é", "Ab", "aB"]
    texts = [None, "", "?!", *[" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(700)]]
    # Many equal texts: which of them rank is decided by their ids.
    texts += [texts[5]] * 40
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(300)] + [(900, None), (901, "unseen"), (902, texts[5])]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = sorted(map(tuple, rank_documents(table(spark, texts), queries, 7).collect()))
    assert found == sorted(plain_ranking(texts, items, 7))
    assert rank_documents(table(spark, texts), queries.limit(0)).count() == 0
    assert rank_documents(table(spark, texts).limit(0), queries).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_written_spans_equal_whole_text_patterns():
    rng = random.Random(1)
    # Invented fragments of addresses and numbers, joined at random.
    parts = ["a.b@c.de", "@", "x_y", "+", "1", "255", "256", ".", " ", "-", "(", ")", "10.0.0.7", "4111 1111 1111 1111", "é", "\n", "+1 (017) 555-0142"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                checksum = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
                valid = {"email": True, "ip": all(p.isdigit() and int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                         "card": 14 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]
                expected += [(kind, *m.span())] if valid else []
        assert written_out(text) == sorted(expected, key=lambda s: (s[1], KINDS.index(s[0]))), text


def test_a_number_given_in_full_before_is_found_again_in_short(spark):
    """Phone and room numbers are invented. Short numbers look alike; only the earlier mention tells."""
    rng, texts = random.Random(4), []
    for _ in range(300):
        tail = f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        texts.append(f"ring +1 (017) {tail} today" if rng.random() < 0.5 else f"part {rng.randint(200, 999)}-{rng.randint(1000, 9999)} fits shelf {rng.randint(1, 99)}")
    texts += [f"ring +1 (017) {n}-0142 today, again {n}-0142" for n in range(200, 240)]
    docs = table(spark, [*texts, None, ""])
    weights = train_on(docs)
    new = "ring +1 (017) 555-0199 today, part 771-2040 is out, again 555-0199"
    assert [[(kind, new[a:b]) for kind, a, b in row] for row in inferred(weights, [new], [written_out(new)], 0.9)] == [[("phone", "555-0199")]]
    rows = {r.doc_id: r for r in find_personal_data(docs, weights).collect()}
    assert len(rows) == len(texts) + 2 and not rows[len(texts) + 1].written and not rows[len(texts) + 2].inferred
    assert not any(rows[i].inferred for i, t in enumerate(texts, 1) if t.startswith("part"))


def test_an_untrained_field_adds_nothing(spark):
    docs = table(spark, ["no numbers here", None])
    rows = find_personal_data(docs.withColumn("text", F.col("text")), train_on(docs)).collect()
    assert all(not r.written and not r.inferred for r in rows)
