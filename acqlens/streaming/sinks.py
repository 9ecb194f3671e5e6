"""Idempotent micro-batch sinks that keep a keyed table current.

:class:`KeyedUpsert` is a ``foreachBatch`` handler.  Each micro-batch carries
the new values of the keys it changed (a streaming aggregation in update
mode); the handler replaces those keys in the stored table and, optionally,
derives a result table from the whole keyed table.  Both become current with
one commit that records the micro-batch id.  A micro-batch that Spark replays
after a failure finds its id already committed and is skipped, so results are
exactly once even though ``foreachBatch`` itself is at-least-once.

The table is kept in buckets (:mod:`acqlens.sources.buckets`): a commit
rewrites those that hold changed keys and leaves the others where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from acqlens.operators.joins import join_null_safe
from acqlens.sources.buckets import BucketedTable

TABLE = "table"
RESULT = "result"


class KeyedUpsert:
    """``foreachBatch`` handler upserting rows by ``keys`` into table ``name`` under ``root``."""

    def __init__(
        self,
        root: str,
        name: str,
        keys: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] | None = None,
        keep: int = 3,
    ) -> None:
        self.table = BucketedTable(root, name, keys, keep=keep)
        self.derive = derive

    def committed_batch(self, spark: SparkSession) -> int:
        """Id of the last committed micro-batch, -1 before the first."""
        last = self.table.last(spark)
        return -1 if last is None else last.details["batch"]

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        base = self.table.last(spark)
        if base is not None and batch_id <= base.details["batch"]:
            return
        with self.table.change(spark, base, {"batch": batch_id}) as change:
            # the changed rows are written once and read back, so the micro-batch is computed once
            changes, touched = change.stage(updates, "changes")
            earlier = change.earlier(TABLE, touched)
            merged = changes
            if earlier is not None:
                merged = join_null_safe(earlier, changes, self.table.keys, "left_anti").unionByName(changes)
            change.rewrite(merged, TABLE, touched)
            if self.derive is not None:
                self.derive(change.whole(TABLE)).write.mode("errorifexists").parquet(f"{change.folder}/{RESULT}")

    def read(self, spark: SparkSession, part: str = TABLE) -> DataFrame | None:
        """The committed keyed table (``part="table"``) or its derived result (``part="result"``)."""
        if part == TABLE:
            return self.table.read(spark, TABLE)
        last = self.table.last(spark)
        return None if last is None else spark.read.parquet(f"{self.table.folder}/{last.version}/{RESULT}")
