"""The whole feed job: publish, refuse, dry runs, limit, delta, and the stream."""

import os

from feedloom.operators.changes import FLAGS
from feedloom.plans import run_queries as rq


def test_stream_resume_equals_uninterrupted(spark, small):
    from feedloom.plans.stream_queries import resume_snapshot_sync, sync_snapshot_stream

    whole = sorted(tuple(r) for r in sync_snapshot_stream(spark, small).collect())
    resumed = sorted(tuple(r) for r in resume_snapshot_sync(spark, small).collect())
    assert whole == resumed and [r[0] for r in whole] == [20261201, 20261202, 20261203]
    # The same counts in one batch over the whole history, whose first snapshot is compared with the saved state.
    counts = {r["snapshot_id"]: r for r in rq.summarize_run(spark, small).collect()}
    changes = {r["snapshot_id"]: r for r in rq.summarize_changes(spark, small).collect()}
    for day, rows, written, skipped, invalid, duplicate, products, passed, *flags, _ in whole:
        assert passed and counts[day][1:] == (rows, written, skipped, invalid, duplicate, products)
        assert flags == [changes[day][c] for c in FLAGS]
    assert whole[0][8] > 0 and not changes[20261201]["first_run"]
