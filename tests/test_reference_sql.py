"""Queries compared with their DuckDB reference SQL on whole small tables."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from feedloom.plans import catalog_queries as cq
from feedloom.plans import run_queries as rq
from feedloom.reference_sql import ORACLE_SQL

QUERIES = {
    "extract_ids": cq.extract_ids,
    "mask_domains": cq.mask_domains,
    "late_arrivals": rq.late_arrivals,
    "load_baseline_state": rq.load_baseline_state,
}


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in QUERIES[name](spark, folder).collect())
    assert expected == got
