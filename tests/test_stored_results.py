"""Stored tables and models: made once, made anew after a change, whole when jobs overlap."""

import shutil

import pytest

from cellarlens.ml import bundle as B


def test_changed_settings_make_a_new_result(spark):
    made = []
    write = lambda folder: made.append(folder) or spark.range(3).write.parquet(folder)
    first = B.published(spark, "settings", "x", {"depth": 4}, write)
    assert B.published(spark, "settings", "x", {"depth": 4}, write) == first and len(made) == 1
    assert B.published(spark, "settings", "x", {"depth": 5}, write) != first
    assert B.published(spark, "settings", "y", {"depth": 4}, write) != first


def test_overlapping_writers_leave_whole_results(spark):
    folders = []

    def fast(folder):
        spark.range(5).write.parquet(folder)

    def slow(folder):  # another job starts and ends meanwhile
        folders.append(B.published(spark, "overlap", "x", None, fast))
        spark.range(5).write.parquet(folder)

    def failing(folder):
        spark.range(2).write.parquet(folder)
        raise OSError("lost")

    with pytest.raises(OSError):
        B.published(spark, "overlap", "x", None, failing)
    folders.append(B.published(spark, "overlap", "x", None, slow))
    later = B.published(spark, "overlap", "x", None, failing)
    assert len(set(folders)) == 2 and later in folders
    assert [spark.read.parquet(f).count() for f in folders] == [5, 5]
