import os
import time

from feedloom.sources.staging import materialize


def shuffle_files(spark):
    """Shuffle files on this machine's disks."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for d in folders for _, _, names in os.walk(str(d)) for f in names if f.startswith("shuffle_")}


def test_staging_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    staged = materialize(spark.range(1000).repartition(5, "id"), "numbers")
    end = time.time() + 5
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert staged.count() == 1000
