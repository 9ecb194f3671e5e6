"""Commits of published tables."""

import gc
import os
import time

import pytest
from acqlens.sources import schemas, storage
from acqlens.sources import tables as T


def _rows(df):
    return [r[0] for r in df.collect()]


def test_commits_follow_each_other_whatever_the_clock_says(spark, scratch, monkeypatch):
    storage.publish(spark.range(1), scratch, "t")
    monkeypatch.setattr(time, "time", lambda: 0.0)
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    storage.publish(spark.range(7, 8), scratch, "t")
    assert _rows(storage.read_published(spark, scratch, "t")) == [7]
    assert storage.last_commit(spark, scratch, "t").number == 2


def test_the_second_writer_of_a_commit_fails(spark, scratch):
    storage.publish(spark.range(1), scratch, "t")
    seen = storage.last_commit(spark, scratch, "t")
    first = storage.commit(spark, scratch, "t", "v-first", seen, {"from": "first"})
    with pytest.raises(storage.CommitConflict):
        storage.commit(spark, scratch, "t", "v-second", seen)
    assert storage.last_commit(spark, scratch, "t") == first
    assert len([n for n in os.listdir(f"{scratch}/t/{storage.COMMITS}") if not n.startswith(".")]) == 2


def test_a_failed_write_leaves_nothing(spark, scratch):
    storage.publish(spark.range(3), scratch, "t")
    before = sorted(os.listdir(f"{scratch}/t"))
    with pytest.raises(Exception):
        storage.publish(spark.range(3).selectExpr("raise_error('lost input') AS id"), scratch, "t")
    assert sorted(os.listdir(f"{scratch}/t")) == before
    assert _rows(storage.read_published(spark, scratch, "t").orderBy("id")) == [0, 1, 2]


def test_checkpoints_are_removed_once_nothing_refers_to_them(spark):
    folder = storage.shared_dir(spark).removeprefix("file:")

    def checkpoints():
        """Number of checkpoints left after Spark has had time to remove those out of use."""
        counts = [-1]
        for _ in range(40):
            gc.collect()
            spark._jvm.System.gc()
            time.sleep(0.25)
            counts.append(len([n for n in os.listdir(folder) if n.startswith("rdd-")]))
            if len(counts) > 8 and len(set(counts[-8:])) == 1:
                break
        return counts[-1]

    kept = storage.materialize(spark.range(5)).filter("id > 1")
    before = checkpoints()
    for _ in range(10):
        storage.materialize(spark.range(5)).collect()
    assert checkpoints() <= before
    assert kept.count() == 3


def _stored(spark, scratch, name, row):
    """Table ``name`` with one row, read from a file, since Spark takes the size of a table from its files."""
    spark.createDataFrame([row], schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    return T.read_table(spark, scratch, name)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
