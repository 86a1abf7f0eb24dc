"""feedloom: product-feed analytics on Spark.

Turns landed e-commerce catalog snapshots into validated product-feed records,
explains every rejected row, guards a snapshot before it is published, writes
stable shards, and derives stock and title patches between snapshots.

Layout:
    functions/  column expressions (trimming, money, ids, URLs, HTML, secrets)
    operators/  DataFrame -> DataFrame jobs (mapping, validation, dedupe, diffs)
    sources/    readers and writers (snapshots, exports, state, feed files)
    plans/      whole jobs and the named queries over the landed tables
    streaming/  the snapshot stream driven by completion markers
"""

__version__ = "0.1.0"
