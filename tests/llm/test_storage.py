"""Files behind stored tables."""

import os
import time

from pyspark.sql import functions as F

from courtside.functions.sizing import broadcast_if_small
from courtside.llm.storage import stored, temporary_tables


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_written_tables_leave_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    before = shuffle_files(spark)
    written, small = stored(counts, "counts"), broadcast_if_small(counts)
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert sorted(written.collect()) == sorted(small.collect()) == sorted(counts.collect())


def test_temporary_tables_go_and_others_stay(spark):
    kept = stored(spark.range(5), "kept")
    with temporary_tables(spark):
        inner = stored(kept, "inner")
        with temporary_tables(spark):
            innermost = stored(inner, "innermost")
        result = broadcast_if_small(inner)
    folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (kept, inner, innermost)]
    assert [os.path.exists(folder) for folder in folders] == [True, False, False]
    assert result.count() == kept.count() == 5
