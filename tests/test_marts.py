"""Published tables: the fact mart, the flat dashboard export and the scheduled refresh of all reports."""

import os

import pytest

from acqlens.plans import marts, reports
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_reads_back_as_returned(spark, scratch, fmt):
    base = data_dir("odd")
    out = marts.flat_dashboard_export(spark, base, scratch, fmt=fmt)
    expected = marts.dashboard_rows(marts.X.expert_facts_table(*marts._three(spark, base)))
    assert out.dtypes == expected.dtypes
    assert _rows(out) == _rows(expected)


def test_export_is_a_flat_folder_whose_files_hold_the_period(spark, scratch):
    out = marts.flat_dashboard_export(spark, data_dir("sf0.001"), scratch)
    folders = {os.path.dirname(path) for path in out.inputFiles()}
    assert len(folders) == 1
    assert "time_period" in spark.read.parquet(out.inputFiles()[0]).columns
    q4 = out.filter("time_period = 'Q4 2024'")
    assert q4.count() == out.filter("quarter(signup_date) = 4 and year(signup_date) = 2024 and time_period <> 'All'").count()


def test_second_export_replaces_first(spark, scratch):
    base = data_dir("sf0.001")
    first = marts.flat_dashboard_export(spark, base, scratch).count()
    second = marts.flat_dashboard_export(spark, base, scratch).count()
    assert first == second == marts.read_export(spark, scratch).count()
    assert os.listdir(scratch) == [marts.EXPORT]
    assert {os.path.dirname(path) for path in marts.read_export(spark, scratch).inputFiles()} == {f"file://{scratch}/{marts.EXPORT}"}


def test_export_keeps_files_it_did_not_write(spark, scratch):
    os.makedirs(f"{scratch}/report")
    with open(f"{scratch}/report/notes.txt", "w") as notes:
        notes.write("kept")
    for number in (1, 2):
        marts.export_report(spark.range(number), scratch, "report")
    assert spark.read.parquet(f"{scratch}/report").count() == 2
    (earlier,) = [name for name in os.listdir(scratch) if name != "report"]
    assert os.listdir(f"{scratch}/{earlier}") == ["notes.txt"]


def test_refresh_publishes_each_report_as_its_job_computes_it(spark, scratch):
    base = data_dir("odd")
    jobs = {
        "funnel_conversion": reports.report_funnel_conversion,
        "weekly_cohorts": reports.report_weekly_cohorts,
        "period_over_period": reports.report_period_over_period,
        "channel_performance": reports.report_channel_performance,
        "campaign_analysis": reports.report_campaign_analysis,
    }
    summary = marts.all_reports_refresh(spark, base, scratch).collect()
    assert [r.report for r in summary] == list(marts.REPORTS)
    for r in summary:
        expected = jobs[r.report](spark, base)
        assert spark.read.parquet(r.folder).columns == expected.columns
        published = marts.read_exported(spark, scratch, f"report_{r.report}", expected.schema)
        assert r.row_count == published.count()
        assert _rows(published) == _rows(expected)


def test_any_report_exports_as_csv_and_reads_back(spark, scratch):
    report = reports.report_channel_performance(spark, data_dir("odd"))
    marts.export_report(report, scratch, "channels", fmt="csv")
    back = marts.read_exported(spark, scratch, "channels", report.schema, fmt="csv")
    assert back.dtypes == report.dtypes
    assert _rows(back) == _rows(report)


def test_refresh_as_csv_reads_back_as_the_reports(spark, scratch):
    base = data_dir("odd")
    summary = marts.all_reports_refresh(spark, base, scratch, fmt="csv").collect()
    expected = reports.report_channel_performance(spark, base)
    back = marts.read_exported(spark, scratch, "report_channel_performance", expected.schema, fmt="csv")
    assert _rows(back) == _rows(expected)
    assert {r.report: r.row_count for r in summary}["channel_performance"] == expected.count()
