"""Published tables: the per-expert fact mart, its flat dashboard export and the scheduled refresh.

Every job writes its tables anew under ``out_dir`` (by default the table
folder of the shared checkpoint location) and puts them in place only once the
write has succeeded, so readers never see a half-written table and an executor
lost mid-write costs a retried task, not a corrupt table.  Exports for the
dashboard lie in folders whose paths stay the same.  The jobs return what they
published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.operators import cohorts, comparison, economics, funnel, periods
from acqlens.operators import facts as X
from acqlens.sources import schemas, storage
from acqlens.sources import tables as T

MART = "expert_facts"
EXPORT = "dashboard_expert_periods"

# CSV keeps a header, surrounding spaces, empty text apart from NULL (written as \N) and full
# microsecond timestamps, so the files read back exactly.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or storage.table_root(spark)


def publish_facts(spark: SparkSession, inputs: T.Inputs, root: str) -> DataFrame:
    """Compute the per-expert fact table, publish it whole as a new version and return it read back.

    Reading the written table back cuts the lineage: every later job starts
    from the stored facts instead of re-aggregating the event log.
    """
    facts = X.expert_facts_table(inputs.experts, inputs.funnel_events, inputs.engagements)
    storage.publish(facts, root, MART)
    return storage.read_published(spark, root, MART)


def expert_facts_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the per-expert fact table every report shares and publish it, replacing the previous one."""
    return publish_facts(spark, T.load(spark, base_dir), _root(spark, out_dir))


def dashboard_rows(facts: DataFrame) -> DataFrame:
    """Each expert's fact row under ``All`` and under its 2024 signup quarter, period label first."""
    labelled = periods.explode_periods(periods.with_quarter(facts))
    return labelled.select("time_period", *X.MART_COLUMNS)


def export_report(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Export ``df`` as flat files (``parquet`` with embedded types, or ``csv`` with a header).

    The files lie in the folder ``name`` under ``root``, whose path never
    changes, in place of those of an earlier export.  Returns that folder.
    """
    folder = f"{root.rstrip('/')}/{name}"
    storage.replace_folder(df, folder, fmt, CSV_OPTIONS if fmt == "csv" else {})
    return folder


def read_exported(spark: SparkSession, root: str, name: str, schema, fmt: str = "parquet") -> DataFrame:
    """The export ``name``, read with ``schema`` and in its column order."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(f"{root.rstrip('/')}/{name}").select(*schema.fieldNames())


def flat_dashboard_export(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish per-expert facts with their period labels as one flat folder of files.

    Every file holds all columns, the period among them.  Rows are sorted by
    period within each file, so a filter on a quarter skips the rest.  ``fmt`` is ``parquet`` (types
    embedded) or ``csv`` (with a header; read back with the declared schema).
    """
    root = _root(spark, out_dir)
    rows = dashboard_rows(X.expert_facts_table(*_three(spark, base_dir)))
    export_report(rows.sortWithinPartitions("time_period"), root, EXPORT, fmt)
    return read_export(spark, root, fmt)


def read_export(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The current dashboard export, with its columns in published order and types."""
    return read_exported(spark, root, EXPORT, dashboard_schema(spark), fmt)


def dashboard_schema(spark: SparkSession):
    """Schema of the export rows (period label first, then the fact columns)."""
    empty = spark.createDataFrame([], schemas.TABLES["experts"])
    events = spark.createDataFrame([], schemas.TABLES["funnel_events"])
    payouts = spark.createDataFrame([], schemas.TABLES["engagements"])
    return dashboard_rows(X.expert_facts_table(empty, events, payouts)).schema


def _three(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return T.experts(spark, base_dir), T.funnel_events(spark, base_dir), T.engagements(spark, base_dir)


REPORTS = ("funnel_conversion", "weekly_cohorts", "period_over_period", "channel_performance", "campaign_analysis")


def all_reports_refresh(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Compute the per-expert facts once, then publish the five dashboard reports from them.

    The facts are written first and read back, so the five reports share one
    aggregation of the event log and payouts instead of five.  ``fmt`` is
    ``parquet`` or ``csv`` (flat files with a header, for dashboards that read
    CSV; see :func:`read_exported`).  Returns one row per published report:
    its name, folder and row count (counted from the written files).
    """
    root = _root(spark, out_dir)
    i = T.load(spark, base_dir)
    facts = publish_facts(spark, i, root)
    built = {
        "funnel_conversion": funnel.funnel_conversion(None, None, facts=facts),
        "weekly_cohorts": cohorts.weekly_cohorts(None, None, facts=facts),
        "period_over_period": comparison.period_over_period(None, None, facts=facts),
        "channel_performance": economics.channel_performance(None, None, None, i.daily_channel_spend, facts=facts),
        "campaign_analysis": economics.campaign_analysis(None, None, None, i.daily_channel_spend, facts=facts),
    }
    summaries = []
    for name in REPORTS:
        folder = export_report(built[name], root, f"report_{name}", fmt)
        written = read_exported(spark, root, f"report_{name}", built[name].schema, fmt)
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report"), F.lit(folder).alias("folder"), "row_count")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.orderBy(F.array_position(F.array(*[F.lit(r) for r in REPORTS]), F.col("report")))

