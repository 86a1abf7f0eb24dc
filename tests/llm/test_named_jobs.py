"""The corpus jobs as named queries over a data folder: one row for each input row, and their columns."""

import os
import struct
import zlib

import pytest

from feedloom.llm import decontamination, lexical_search, licenses, near_duplicates, neighbours, packing, personal_data, web_archive

JOBS = {
    licenses.license_labels: ("documents", "doc_id n_words n_base first_word last_word base_labels labels score"),
    web_archive.archived_pages: ("pages", "page_id payload_bytes payload_digest record_type refers_to"),
    near_duplicates.near_duplicate_groups: ("documents", "doc_id n_shingles component_id"),
    personal_data.personal_data: ("documents", "doc_id n_email n_ip n_card n_phone base_sha256 spans"),
    decontamination.contaminated_documents: (None, "doc_id item_id shared item_shingles containment"),
    neighbours.nearest_embeddings: (None, "query_id rank vec_id score"),
    lexical_search.benchmark_matches: (None, "item_id rank doc_id score"),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_columns_and_rows(spark, small, job):
    source, columns = JOBS[job]
    found = job(spark, small)
    assert found.columns == columns.split()
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{small}/{source}.parquet").count() if source else rows


def test_packed_ids_are_those_of_the_tokenizer(spark, small):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    pieces = packing.packed_documents(spark, small).collect()
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert (len(own), len(ids[p.doc_id])) == (p.length, p.doc_tokens)
        assert zlib.crc32(struct.pack(f"<{len(own)}I", *own)) == p.ids_crc32
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
