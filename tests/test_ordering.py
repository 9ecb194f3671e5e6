"""Exact positions and percentiles computed across tasks equal Spark's single-task window answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.operators import ordering as O
from acqlens.sources import tables as T
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def events(spark, request):
    # event names are very uneven in size, so one group spans many range partitions
    ev = T.funnel_events(spark, data_dir(request.param))
    days = C.elapsed_days(F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), "event_timestamp")
    return ev.select("event_name", days.alias("v"), "expert_id")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_numbers_equal_window_row_number(events):
    order = [F.col("v").asc_nulls_last(), F.col("expert_id").asc_nulls_last()]
    got = O.row_number_within(events, ["event_name"], order, "rn", partitions=7)
    w = Window.partitionBy("event_name").orderBy(*order)
    expected = events.withColumn("rn", F.row_number().over(w))
    # rows tied on every key may swap numbers; compare the values found at each position
    pick = ["event_name", "rn", "v"]
    assert _rows(got.select(*pick)) == _rows(expected.select(*pick))


def test_exact_percentiles_equal_builtin_percentile(events):
    qs = (0.0, 0.25, 0.5, 0.9, 1.0)
    names = [f"p{i}" for i in range(len(qs))]
    got = O.exact_percentiles(events, ["event_name"], "v", qs, names, partitions=7)
    expected = (
        events.filter(F.col("v").isNotNull())
        .groupBy("event_name")
        .agg(*[F.percentile("v", q).alias(n) for q, n in zip(qs, names)])
    )
    a = {r.event_name: r for r in got.collect()}
    b = {r.event_name: r for r in expected.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for n in names:
            assert getattr(a[k], n) == pytest.approx(getattr(b[k], n), rel=1e-12, abs=1e-6)
