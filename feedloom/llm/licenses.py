"""License scan with a positional index of rare words.

Every license has one or more wordings, and each wording has mandatory phrases: runs of words
that none of its versions lacks. A first pass over the corpus counts the documents of each
license word. The index then lists the two rarest words of every phrase with the phrases and
positions where they stand.

A file is looked up by the words that the index lists. Each one's postings say where a phrase
would begin; only places on which both words of a phrase agree are left, and there the whole
phrase is verified. A wording stands where all its phrases do, in order and about as far from
each other as in the wording, so inserted, left out or changed words in between don't hide it.
All places are found, as a phrase can't stand anywhere without its rarest words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.license_texts import BASE_NAMES, NAMES, WORDINGS
from feedloom.llm.staging import documents
from feedloom.llm.text import PUNCTUATION, slices, split_words, word_hashes

# Words a phrase is looked up by, and by what share of their distance phrases may be moved.
KEYS = 2
STRETCH = 0.5


@dataclass(frozen=True)
class Template:
    """Words that state a license; all `phrases` must stand in order."""

    label: str
    text: str
    phrases: tuple[str, ...]
    base: bool = False


TEMPLATES = (
    *(Template(label, name, (name,), True) for label, name in BASE_NAMES.items()),
    *(Template(label, name, (name,)) for label, some in NAMES.items() for name in some),
    *(Template(label, text, phrases) for label, (text, phrases) in WORDINGS.items()),
)
PLACES = "doc_id long, n_words long, places array<struct<label: string, base: boolean, word: long, coverage: double>>"
PLACE = pa.struct([("label", pa.string()), ("base", pa.bool_()), ("word", pa.int64()), ("coverage", pa.float64())])


def plain_words(text: str) -> list[str]:
    """A text's words as the scan sees them."""
    words = split_words(pa.array([text]), PUNCTUATION)
    return [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end, strict=True)]


def numbered(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's number in the sorted hashes `known`, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def document_counts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How many documents hold each known word, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), "i8")
        for batch in batches:
            for rows in slices(batch):
                words = split_words(rows.column("text"), PUNCTUATION)
                found = numbered(words.hashes, known)
                hit = np.flatnonzero(found >= 0)
                owner = np.searchsorted(words.first, hit, "right") - 1
                total += np.bincount(np.unique(owner * len(known) + found[hit]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(known)), "n": total})

    counts = np.zeros(len(known), "i8")
    for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect():
        counts[r[0]] = r[1]
    return counts


@dataclass
class PhraseIndex:
    """Phrases as word numbers, and postings sorted by word: phrase and position in it."""

    phrases: list[np.ndarray]
    word: np.ndarray
    phrase: np.ndarray
    offset: np.ndarray
    keys: np.ndarray


def index_phrases(phrases: list[np.ndarray], counts: np.ndarray) -> PhraseIndex:
    """Postings of each phrase's rarest words. A word that a phrase repeats is listed once."""
    postings = []
    for i, words in enumerate(phrases):
        distinct, first = np.unique(words, return_index=True)
        rarest = np.argsort(counts[distinct], kind="stable")[:KEYS]
        postings += [(w, i, o) for w, o in zip(distinct[rarest].tolist(), first[rarest].tolist(), strict=True)]
    word, phrase, offset = np.array(sorted(postings)).T
    return PhraseIndex(phrases, word, phrase, offset, np.bincount(phrase, minlength=len(phrases)))


def phrase_places(index: PhraseIndex, ids: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each phrase, the places (word numbers in the slice, sorted) where it stands inside one document."""
    low, high = (np.searchsorted(index.word, ids, side) for side in ("left", "right"))
    hit = np.flatnonzero(high > low)
    n = (high - low)[hit]
    posting = np.repeat(low[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
    start, phrase = np.repeat(hit, n) - index.offset[posting], index.phrase[posting]
    # Keep the places on which all listed words of a phrase agree.
    place, votes = np.unique(phrase * (2 * len(ids) + 1) + start + len(ids), return_counts=True)
    phrase, start = place // (2 * len(ids) + 1), place % (2 * len(ids) + 1) - len(ids)
    agreed = votes == index.keys[phrase]
    phrase, start = phrase[agreed], start[agreed]
    found = []
    for i, words in enumerate(index.phrases):
        own = start[slice(*np.searchsorted(phrase, (i, i + 1)))]
        own = own[(own >= 0) & (own + len(words) <= len(ids))]
        for k, w in enumerate(words):
            own = own[ids[own + k] == w]
        found.append(own[np.searchsorted(first, own, "right") == np.searchsorted(first, own + len(words) - 1, "right")])
    return found


def in_order(places: list[np.ndarray], offsets: list[int], first: np.ndarray) -> np.ndarray:
    """Places of the first phrase that the others follow in the same document, about as far apart as their offsets."""
    start = places[0]
    owner, last, sound = np.searchsorted(first, start, "right"), start, np.ones(len(start), bool)
    for before, after, own in zip(offsets, offsets[1:], places[1:], strict=False):
        gap = after - before
        at = np.searchsorted(own, last + int(gap * (1 - STRETCH)))
        following = np.append(own, np.iinfo("i8").max)[at]
        sound &= following <= last + int(gap * (1 + STRETCH)) + 1
        last = np.where(sound, following, last)
        sound &= np.searchsorted(first, last, "right") == owner
    return start[sound]


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Every place in every document where a license is named or worded.

    Returns doc_id, n_words and places: label, base, first word of the first phrase from 0, and
    the share of the wording's distinct words that stand about there. Null and empty texts have
    no words or places; repeated rows are scanned each for itself; other columns are ignored."""
    texts = [plain_words(t.text) for t in templates]
    phrases = sorted({p for t in templates for p in t.phrases})
    words = sorted({w for text in texts for w in text} | {w for p in phrases for w in p.split()})
    hashes = word_hashes(words)
    order = np.argsort(hashes)
    known, number = hashes[order], {words[i]: n for n, i in enumerate(order)}
    index = index_phrases([np.array([number[w] for w in p.split()]) for p in phrases], document_counts(docs, known))
    wordings = []
    for t, text in zip(templates, texts, strict=True):
        offsets = [next(i for i in range(len(text)) if text[i : i + len(p.split())] == p.split()) for p in t.phrases]
        wordings.append((t, np.unique([number[w] for w in text]), len(text), offsets, [phrases.index(p) for p in t.phrases]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                split = split_words(rows.column("text"), PUNCTUATION)
                ids, first, found = numbered(split.hashes, known), split.first, [[] for _ in range(rows.num_rows)]
                places = phrase_places(index, ids, first)
                for template, distinct, size, offsets, own in wordings:
                    for place in in_order([places[p] for p in own], offsets, first).tolist():
                        d = int(np.searchsorted(first, place, "right")) - 1
                        begin = max(int(first[d]), place - offsets[0])
                        around = ids[begin : min(int(first[d + 1]), begin + int(size * (1 + STRETCH)))] if len(own) > 1 else distinct
                        found[d].append({"label": template.label, "base": template.base, "word": place - int(first[d]), "coverage": float(np.isin(distinct, around).mean())})
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(split.counts), pa.array(found, pa.list_(PLACE))], ["doc_id", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, PLACES)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, and where the first and last name stands."""
    found = scan_licenses(documents(spark, folder))
    base = F.filter("places", lambda p: p.base)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p.word)).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p.word)).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.coverage)), F.lit(0.0)).alias("score"),
    )
