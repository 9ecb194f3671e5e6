"""Ingestion jobs: read each input table with its declared schema, validate it, publish the results.

Each job publishes a clean table and, where rows can be rejected, a
quarantine with the reason, as new versions under ``out_dir`` (by default the
table folder of the shared checkpoint location), and returns the published
clean table.  What both outputs need is written once to the shared checkpoint
folder, from where a lost executor's part is read again: classified payouts, and
for events the ids that have no signup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.operators import validation
from acqlens.sources import storage
from acqlens.sources import tables as T


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or storage.table_root(spark)


def ingest_validate_experts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one validated row per expert id and a report of conflicting or NULL ids."""
    root = _root(spark, out_dir)
    valid, issues = validation.validate_experts(T.experts(spark, base_dir))
    storage.publish(valid, root, "experts_validated")
    storage.publish(issues, root, "experts_rejected_ids")
    return storage.read_published(spark, root, "experts_validated")


def ingest_validate_funnel_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish distinct exact funnel events of known experts and quarantine every other row with a reason."""
    root = _root(spark, out_dir)
    classified = validation.classify_stored_events(T.funnel_events(spark, base_dir), T.experts(spark, base_dir))
    clean, quarantine = validation.split_events(classified)
    storage.publish(clean, root, "funnel_events_clean")
    storage.publish(quarantine, root, "funnel_events_quarantine")
    return storage.read_published(spark, root, "funnel_events_clean")


def ingest_validate_engagements(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish payouts to known experts with an amount and quarantine orphan and empty payouts."""
    root = _root(spark, out_dir)
    classified = validation.classify_payouts(T.engagements(spark, base_dir), T.experts(spark, base_dir))
    classified = storage.materialize(classified)
    clean = classified.filter(F.col("issue").isNull()).select(*validation.PAYOUT_COLUMNS)
    storage.publish(clean, root, "engagements_clean")
    storage.publish(classified.filter(F.col("issue").isNotNull()), root, "engagements_quarantine")
    return storage.read_published(spark, root, "engagements_clean")


def ingest_validate_daily_channel_spend(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every spend row with the first issue that stops it being attributed or summed."""
    root = _root(spark, out_dir)
    storage.publish(validation.flag_spend(T.daily_channel_spend(spark, base_dir)), root, "daily_channel_spend_flagged")
    return storage.read_published(spark, root, "daily_channel_spend_flagged")
