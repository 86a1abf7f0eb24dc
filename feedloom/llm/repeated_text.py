"""Removal of passages that repeat an earlier one, by suffix sorting.

Every string of 100 bytes that also starts earlier in the corpus is found, across and
within documents. To bring equal strings together, each string is tied to its anchor, the
24 bytes in it with the smallest hash; neighbouring strings with one anchor form a piece.
Equal strings have equal anchors, so strings around an anchor that occurs once are unique
and go no further.

Of pieces that repeat as a whole, all but the first are repeats. Different pieces around
one anchor share some of their strings only: they are laid out in shards, whose suffixes
are sorted by induction with disk-backed queues. Neighbours with a common prefix of 100
bytes or more are equal strings. Anchors with very many different pieces, such as the edges
of a passage that is everywhere, are cut into single strings and grouped by those."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from feedloom.llm.staging import documents, in_small_batches, materialize, sheltered
from feedloom.llm.suffix_order import suffix_order
from feedloom.llm.text import prefix_hash, rolling_hash, slices, span_hash, utf8

LENGTH = 100
ANCHOR = 24
SHARD_BYTES = 2 << 20
MANY = 2000
# Anchors with over a thousandth of all pieces are spread over this many tasks.
SPREAD = 64
PIECES = "anchor long, content long, row long, place long"
_STEP = 128
_HIGH = np.uint64(0xFFFFFFFF00000000)


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def pieces(column: pa.Array) -> tuple[np.ndarray, ...]:
    """For each piece: anchor and content hashes, document, first start and number of starts."""
    data, at = utf8(column)
    none = np.zeros(0, "i8")
    if len(data) < LENGTH:
        return none.astype("u8"), none.astype("u8"), none, none, none
    sums = prefix_hash(data)
    hashes = rolling_hash(sums, ANCHOR)
    place = np.arange(len(hashes), dtype="u8")
    anchor = least_in_window((hashes & _HIGH) | place, LENGTH - ANCHOR + 1)
    whole = np.ones(len(anchor), bool)
    for end in at[1:].tolist():
        whole[max(0, end - LENGTH + 1) : end] = False
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    begin = np.flatnonzero(new)
    owner = np.searchsorted(at, begin, "right") - 1
    n = np.minimum(np.append(begin[1:], len(data)), at[owner + 1] - LENGTH + 1) - begin
    return hashes[(anchor[begin] & ~_HIGH).astype("i8")], span_hash(sums, begin, begin + n + LENGTH - 1), owner, begin - at[owner], n


def all_pieces(rows: DataFrame) -> DataFrame:
    """(anchor, content, row, place) of every piece; `place` holds first start and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                anchor, content, owner, start, n = pieces(part.column("text"))
                row = part.column("_row").to_numpy()[owner]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor.view("i8"), content.view("i8"), row, start * _STEP + n)], ["anchor", "content", "row", "place"])

    return rows.select("_row", "text").mapInArrow(run, PIECES)


def earliest() -> Column:
    return F.struct(F.col("_doc").isNull().alias("unnamed"), "_doc", "row", "place")


def with_anchors(found: DataFrame, anchors: DataFrame) -> DataFrame:
    """The pieces around these anchors, which come with their number of pieces `n`.

    An anchor with over a thousandth of all pieces is spread over many tasks. There are fewer
    than a thousand such anchors, so they can be broadcast."""
    most = (anchors.agg(F.sum("n")).first()[0] or 0) / 1000
    common, tasks = anchors.where(F.col("n") > most).select("anchor"), F.lit(SPREAD).cast("long")
    marked = found.join(F.broadcast(common.withColumn("_common", F.lit(True))), "anchor", "left")
    part = F.when(F.col("_common"), F.pmod(F.xxhash64("row", "place"), tasks)).otherwise(0)
    rest = anchors.where(F.col("n") <= most).select("anchor", F.lit(0).cast("long").alias("_part"))
    spread = rest.unionByName(common.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))))
    return marked.withColumn("_part", part).drop("_common").join(spread, ["anchor", "_part"], "left_semi").drop("_part")


def not_first(found: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that aren't the first of their group in document order. Rows are told apart by their
    places, so large groups are spread evenly."""
    firsts = found.groupBy(*keys).agg(F.min(earliest()).alias("first")).select("first.row", "first.place")
    return found.select("row", "place").join(firsts, ["row", "place"], "left_anti")


def cut_out(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Bytes of wanted pieces. Pieces of a crowded anchor come as the hashes of their single strings."""
    asked = wanted.groupBy("row").agg(F.first("_doc").alias("_doc"), F.collect_list(F.struct("anchor", "place", "crowded")).alias("asked"))
    schema = "anchor long, content long, row long, _doc long, place long, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, at = utf8(part.column("text"))
                sums, out = None, []
                for i, (row, doc, asked) in enumerate(zip(*(part.column(c).to_pylist() for c in ("row", "_doc", "asked")), strict=True)):
                    for p in asked:
                        start, n = divmod(p["place"], _STEP)
                        begin = int(at[i]) + start
                        if not p["crowded"]:
                            out.append((p["anchor"], None, row, doc, p["place"], data[begin : begin + n + LENGTH - 1].tobytes()))
                            continue
                        sums = prefix_hash(data) if sums is None else sums
                        each = begin + np.arange(n)
                        marks = span_hash(sums, each, each + LENGTH).view("i8").tolist()
                        out += [(p["anchor"], mark, row, doc, (start + k) * _STEP + 1, None) for k, mark in enumerate(marks)]
                columns = zip(*out, strict=True) if out else [[]] * 6
                kinds = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "content", "row", "_doc", "place", "bytes"])

    return rows.select("_row", "text").join(asked, F.col("_row") == F.col("row")).drop("_row").mapInArrow(run, schema)


def repeats_in_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Strings of a shard's pieces that also start in an earlier piece."""
    shard = shard.sort_values(["_doc", "row", "place"], na_position="last", kind="stable")
    size = shard["bytes"].str.len().to_numpy()
    begin = np.cumsum(size + 1) - size - 1
    text = np.frombuffer(b"\0".join(shard["bytes"]) + b"\0\0", "u1").astype("i2") + 1
    text[begin[1:] - 1] = 1
    text[-2:] = (1, 0)
    piece = np.repeat(np.arange(len(size)), size + 1)
    valid = np.zeros(len(text), bool)
    valid[: len(piece)] = np.arange(len(piece)) - begin[piece] <= (size - LENGTH)[piece]
    order = np.concatenate([p[valid[p]] for p in suffix_order(text)])
    a, b = order[:-1], order[1:]
    alive = np.arange(len(a))
    for k in range(LENGTH):
        alive = alive[text[a[alive] + k] == text[b[alive] + k]]
    equal = np.zeros(len(order), bool)
    equal[alive + 1] = True
    group = np.cumsum(~equal) - 1
    # Pieces lie in document order, so the smallest position of equal strings is the first one.
    least = np.minimum.reduceat(order, np.flatnonzero(~equal))
    repeated = np.sort(order[order != least[group]])
    start = repeated - begin[piece[repeated]] + shard["place"].to_numpy()[piece[repeated]] // _STEP
    return pd.DataFrame({"row": shard["row"].to_numpy()[piece[repeated]], "place": start * _STEP + 1})


def repeated_starts(rows: DataFrame) -> DataFrame:
    """(row, place) of all runs of 100-byte strings that also start earlier."""
    seen = materialize(all_pieces(rows).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    names = rows.select(F.col("_row").alias("_of"), F.col("doc_id").cast("long").alias("_doc"))
    common = with_anchors(all_pieces(rows), seen).join(names, F.col("row") == F.col("_of")).drop("_of")
    common = materialize(common, "pieces")
    copies = not_first(common, ["anchor", "content"])

    kinds = common.groupBy("anchor", "content").agg(F.min(earliest()).alias("first"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "anchor").select("anchor", "first.*", (F.col("kinds") > MANY).alias("crowded"))
    cut = materialize(cut_out(rows, wanted), "strings")
    total = cut.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = cut.where("bytes is not null").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(1 + total // SHARD_BYTES)))
    sorted_out = shards.groupBy("shard").applyInPandas(repeats_in_shard, "row long, place long")
    return copies.unionByName(sorted_out).unionByName(not_first(cut.where("bytes is null"), ["anchor", "content"]))


def removed_spans(size: int, places: np.ndarray) -> np.ndarray:
    """Maximal runs (start, end) of bytes that the strings at these places cover."""
    edge = np.zeros(size + 1, "i8")
    np.add.at(edge, places // _STEP, 1)
    np.add.at(edge, places // _STEP + places % _STEP + LENGTH - 1, -1)
    inside = np.concatenate(([False], np.cumsum(edge)[:-1] > 0, [False]))
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def rereadable(docs: DataFrame) -> bool:
    """True if `docs` only picks columns of Parquet files, each read once."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.deterministic():
        plan = plan.children().head()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString().lower() != "parquet":
        return False
    sizes = docs.groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.row_index").alias("last"))
    return sizes.where("rows != last + 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """Add `_row`, made of a file's number and a row's place in it.

    Spark may split files differently each time it reads them, as executors come and go;
    these numbers stay the same. Rows that don't come straight from files are written first."""
    docs = docs if rereadable(docs) else materialize(docs, "documents")
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "_file long, _path string")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    row = F.shiftleft("_file", 40) + F.col("_index")
    return placed.join(F.broadcast(files), "_path").select(*docs.columns, row.alias("_row"))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add `_spans`, the byte runs (start, end) covered by repeated strings, to documents.

    Null texts are empty. Documents go by doc_id, null last; rows with one doc_id go by their
    order in the input, so a repeated row repeats its first. An empty table gives no rows."""
    rows = numbered(in_small_batches(docs))
    found = repeated_starts(rows).groupBy("row").agg(F.collect_list("place").alias("_places"))
    schema = StructType([*docs.schema, *StructType.fromDDL("_spans array<struct<start: long, stop: long>>")])
    names, kind = docs.columns, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                size, places = np.diff(utf8(part.column("text"))[1]), part.column("_places")
                spans = [[{"start": a, "stop": b} for a, b in removed_spans(n, np.asarray(places[i].values)).tolist()] if places[i].is_valid else [] for i, n in enumerate(size.tolist())]
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, pa.array(spans, kind)], schema.names)

    return rows.join(found, F.col("_row") == F.col("row"), "left").drop("row").mapInArrow(run, schema)


def keep_bytes(text: bytes, spans: list[dict]) -> bytes:
    """What is left of a text without the spans."""
    ends = [0, *(x for s in spans for x in (s["start"], s["stop"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))


@sheltered
def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages cut out of `text` (and `n_chars` adjusted).

    A character of which only a part is covered stays out of the text. Texts without
    repeats, null ones included, stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = [keep_bytes(t.encode(), s).decode(errors="ignore") if s else t for t, s in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist(), strict=True)]
                at = part.schema.get_field_index("text")
                part = part.set_column(at, part.schema.field(at), pa.array(text, part.schema.field(at).type))
                yield part.drop_columns(["_spans"])

    cut = with_repeats(docs).mapInArrow(run, docs.schema)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, spans = [(t or "").encode() for t in part.column("text").to_pylist()], part.column("_spans").to_pylist()
                removed = [sum(s["stop"] - s["start"] for s in own) for own in spans]
                digest = [hashlib.sha256(keep_bytes(t, own)).hexdigest() for t, own in zip(texts, spans, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array([len(s) for s in spans], pa.int64()), pa.array(digest)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(documents(spark, folder).select("doc_id", "text"))
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
