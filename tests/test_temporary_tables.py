import os
import time

from facturo.session import stored, temporary_tables


def folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file:").replace("///", "/"))


def test_only_kept_tables_outlive_their_block(spark):
    before = stored(spark.range(3), "before")
    with temporary_tables(spark):
        with temporary_tables(spark):
            inner, kept = stored(spark.range(4), "inner"), stored(spark.range(5), "kept", keep=True)
            gone = folder(inner)
        assert not os.path.exists(gone) and kept.count() == 5
        last = stored(kept, "last", keep=True)
        outer = folder(kept)
    assert not os.path.exists(outer)
    assert last.count() == 5 and before.count() == 3


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "counts")
    for _ in range(100):  # they are deleted in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 7
