"""Keep the per-expert fact table current by merging batches instead of rebuilding it.

The store under ``root`` holds three tables keyed by expert, committed together:

* ``events`` – per-expert event partials (stage flags, rejection, earliest
  engagement, counts), including experts whose signup has not arrived yet:
  their events are held here and show up in the facts once the expert does;
* ``payouts`` – per-expert payout sums and counts;
* ``facts`` – the published fact table, derived from the signups and the other two.
  It holds every column of the signups seen so far, so they are not kept apart.

Every partial is a max, min or sum, so merging a batch is one union and one
aggregation by ``expert_id`` per part, and the facts are joins on that same
key.  New signups are merged with the known ones on the way into these joins.
The tables are kept in buckets (:mod:`acqlens.sources.buckets`),
and a merge rewrites only those that hold experts of the batch.

A merge becomes current with a single commit after every part is written.  A
batch is therefore applied wholly or not at all; a job that stops half-way
leaves the previous state current, and re-running it applies the batch once.
The ids of all applied batches are stored with each commit, so replaying a
batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.operators import facts as X
from acqlens.sources import schemas
from acqlens.sources.buckets import BucketedTable

STORE = "expert_facts_store"
BATCHES = "batches"


def _store(root: str, keep: int = 2) -> BucketedTable:
    return BucketedTable(root, STORE, ["expert_id"], keep=keep, gather=False)


def stored_facts(spark: SparkSession, root: str) -> DataFrame | None:
    """The current per-expert fact table of the store."""
    return _store(root).read(spark, "facts")


def applied_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Ids of the batches merged so far."""
    store = _store(root)
    last = store.last(spark)
    return None if last is None else spark.read.parquet(f"{store.folder}/{last.version}/{BATCHES}")


def merge_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    experts: DataFrame | None = None,
    events: DataFrame | None = None,
    engagements: DataFrame | None = None,
) -> bool:
    """Merge one batch of signup rows, lifecycle events and payouts into the store.

    Any of the three inputs may be missing from a batch.  Returns False, and
    writes nothing, when the batch id was applied before.
    """
    return FactStore(spark, root).merge(batch_id, experts=experts, events=events, engagements=engagements)


class FactStore:
    """A fact store that merges batches and keeps its newest ``keep`` states readable.

    What only older states need is removed as far as this object wrote it.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2) -> None:
        self.spark = spark
        self.root = root
        self.table = _store(root, keep)

    def merge(
        self,
        batch_id: str,
        experts: DataFrame | None = None,
        events: DataFrame | None = None,
        engagements: DataFrame | None = None,
    ) -> bool:
        """Merge one batch (see :func:`merge_batch`); False when it was applied before."""
        spark, base = self.spark, self.table.last(self.spark)
        batches = spark.range(1).select(F.lit(batch_id).alias("batch_id"))
        if base is not None:
            applied = spark.read.parquet(f"{self.table.folder}/{base.version}/{BATCHES}")
            if not applied.filter(F.col("batch_id") == F.lit(batch_id)).isEmpty():
                return False
            batches = applied.unionByName(batches)
        fresh = {
            "events": (X.event_facts(events) if events is not None else None, X.merge_event_facts),
            "payouts": (X.expert_ltv(engagements) if engagements is not None else None, X.merge_ltv),
        }
        with self.table.change(spark, base, {}) as change:
            staged, merged, touched = {}, {}, set()
            if experts is not None:
                # repeated rows collapse in the merge below, which shuffles by expert anyway
                signups = experts.select(*X.EXPERT_DIMENSIONS).filter(F.col("expert_id").isNotNull())
                staged["experts"], touched = change.stage(signups, "new_experts")
            for part, (rows, _) in fresh.items():
                if rows is not None and part in change.places:
                    staged[part], buckets = change.stage(rows, f"new_{part}")
                    touched |= buckets
                elif rows is not None:
                    # nothing to merge with: the rows stay where they are written first
                    merged[part] = change.rewrite(rows, part, ())
                    touched |= set(change.places[part])
            for part, (_, combine) in fresh.items():
                if part in merged:
                    continue
                pieces = [df for df in (change.earlier(part, touched), staged.get(part)) if df is not None]
                # either piece alone has one row per expert already
                rows = combine(*pieces) if len(pieces) > 1 else pieces[0] if pieces else _empty_part(spark, part)
                merged[part] = change.rewrite(rows, part, touched) if part in staged else rows
            known = change.earlier("facts", touched)
            known = (_empty_part(spark, "experts") if known is None else known).select(*X.EXPERT_DIMENSIONS)
            merged["experts"] = X.merge_experts(known, staged["experts"]) if "experts" in staged else known
            facts = X.mart_table(X.combine_facts(merged["experts"], merged["events"], merged["payouts"]))
            change.rewrite(facts, "facts", touched)
            batches.coalesce(1).write.mode("errorifexists").parquet(f"{change.folder}/{BATCHES}")
        return True

    def facts(self) -> DataFrame | None:
        return stored_facts(self.spark, self.root)


def _empty_part(spark: SparkSession, part: str) -> DataFrame:
    """An empty part with the columns a merge produces, for a store that has not seen that input yet."""
    if part == "experts":
        # with a limit of 0 Spark plans no join of the facts, which are empty too
        return spark.createDataFrame([], schemas.TABLES["experts"]).limit(0)
    if part == "events":
        return X.event_facts(spark.createDataFrame([], schemas.TABLES["funnel_events"]))
    return X.expert_ltv(spark.createDataFrame([], schemas.TABLES["engagements"]))
