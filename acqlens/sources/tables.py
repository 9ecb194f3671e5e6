"""Batch readers for the input tables.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
Parquet files).  Tables are read with their declared schema, so a query that
selects two columns reads only those two from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acqlens.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def experts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "experts")


def funnel_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "funnel_events")


def engagements(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "engagements")


def dated_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dated_payouts")


def daily_channel_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_channel_spend")


@dataclass(frozen=True)
class Inputs:
    """The four input tables of one data set, as lazy DataFrames."""

    experts: DataFrame
    funnel_events: DataFrame
    engagements: DataFrame
    daily_channel_spend: DataFrame


def load(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(
        experts=experts(spark, base_dir),
        funnel_events=funnel_events(spark, base_dir),
        engagements=engagements(spark, base_dir),
        daily_channel_spend=daily_channel_spend(spark, base_dir),
    )
