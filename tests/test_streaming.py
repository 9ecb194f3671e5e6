"""Streaming jobs: results equal the batch computation over all rows, across restarts and replays.

Each test builds a source folder from the given tables, split into files by
a hash of each row, feeds part of it, stops, adds the rest (late rows,
re-deliveries, events before their signups) and restarts on the same output
folder.
"""

import os

import pytest
from pyspark.sql import functions as F

from acqlens.operators import facts as X
from acqlens.plans import building_blocks, ingest, reports
from acqlens.sources import tables as T
from acqlens.streaming import jobs as J
from acqlens.streaming.sinks import KeyedUpsert
from tests.conftest import data_dir

BASE = "sf0.001"


def _pieces(df, n=3):
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [df.filter(h == k) for k in range(n)]


def _add(piece, src, name):
    piece.coalesce(1).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _same(got, expected):
    assert got.dtypes == expected.dtypes
    assert _rows(got) == _rows(expected)


@pytest.fixture()
def dirs(scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    return src, out


def test_spend_totals_absorb_late_days_across_restart(spark, dirs):
    src, out = dirs
    spend = T.daily_channel_spend(spark, data_dir(BASE))
    late, early = spend.filter(F.col("date") < "2024-06-01"), spend.filter(F.col("date") >= "2024-06-01")
    _add(early, src, "daily_channel_spend")
    J.stream_daily_spend_totals(spark, src, out)
    _add(late, src, "daily_channel_spend")
    _same(J.stream_daily_spend_totals(spark, src, out), J.daily_spend_totals(spend))


def test_signups_count_a_redelivered_row_once(spark, dirs):
    src, out = dirs
    experts = T.experts(spark, data_dir(BASE))
    a, b, c = _pieces(experts)
    _add(a, src, "experts")
    _add(b, src, "experts")
    J.stream_daily_signups_by_source(spark, src, out)
    _add(c, src, "experts")
    _add(a, src, "experts")
    expected = experts.groupBy(F.to_date("signup_date").alias("signup_day"), "signup_source").agg(
        F.countDistinct("expert_id").alias("signups")
    )
    _same(J.stream_daily_signups_by_source(spark, src, out), expected)


def test_payout_totals_count_every_row_once_across_restart(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    a, b, c = _pieces(T.engagements(spark, base))
    _add(a, src, "engagements")
    J.stream_expert_payout_totals(spark, src, out)
    J.stream_expert_payout_totals(spark, src, out)
    _add(b, src, "engagements")
    _add(c, src, "engagements")
    _same(J.stream_expert_payout_totals(spark, src, out), building_blocks.expert_lifetime_value(spark, base))


def test_activation_state_revised_by_late_rejection(spark, dirs):
    src, out = dirs
    events = T.funnel_events(spark, data_dir(BASE))
    rejections = events.filter(F.col("event_name") == "verification_rejected")
    _add(events.filter(F.col("event_name") != "verification_rejected"), src, "funnel_events")
    first = J.stream_first_activation_state(spark, src, out)
    assert first.filter("was_rejected").count() == 0
    _add(rejections, src, "funnel_events")
    _same(J.stream_first_activation_state(spark, src, out), J.activation_state(events))


def test_stage_counts_equal_funnel_after_late_rows(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    spark.read.parquet(T.table_path(base, "experts")).write.parquet(os.path.join(src, "experts.parquet"))
    a, b, c = _pieces(T.funnel_events(spark, base))
    _add(c, src, "funnel_events")
    J.stream_funnel_stage_counts(spark, src, out)
    _add(a, src, "funnel_events")
    _add(b, src, "funnel_events")
    expected = reports.funnel_conversion_rates(spark, base).select("time_period", "sort_order", "stage", "experts_reached")
    _same(J.stream_funnel_stage_counts(spark, src, out), expected)


def test_weekly_cohorts_join_events_that_arrive_before_signups(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    ex = _pieces(T.experts(spark, base))
    ev = _pieces(T.funnel_events(spark, base))
    _add(ex[0], src, "experts")
    for p in ev:
        _add(p, src, "funnel_events")
    J.stream_weekly_cohort_activation(spark, src, out)
    _add(ex[1], src, "experts")
    _add(ex[2], src, "experts")
    expected = reports.report_weekly_cohorts(spark, base).select(
        "signup_week", "cohort_size", "activated_count", "activation_rate_pct"
    )
    _same(J.stream_weekly_cohort_activation(spark, src, out), expected)


def test_event_quarantine_publishes_each_clean_event_once(spark, dirs, scratch):
    src, out = dirs
    base = data_dir("odd")
    spark.read.parquet(T.table_path(base, "experts")).write.parquet(os.path.join(src, "experts.parquet"))
    a, b = _pieces(T.funnel_events(spark, base), 2)
    _add(a, src, "funnel_events")
    J.stream_event_quarantine(spark, src, out)
    _add(b, src, "funnel_events")
    _add(a, src, "funnel_events")
    got = J.stream_event_quarantine(spark, src, out)
    expected = ingest.ingest_validate_funnel_events(spark, base, os.path.join(scratch, "batch"))
    _same(got, expected)
    quarantine = J.read_quarantine(spark, out)
    assert {r.issue for r in quarantine.select("issue").distinct().collect()} <= {"null_id", "unknown_id", "unknown_name"}
    experts = T.experts(spark, base)

    def invalid(events):
        return ingest.validation.classify_events(events, experts).filter("issue is not null").count()

    # every invalid delivery is kept, so the re-delivered piece is quarantined twice
    assert quarantine.count() == invalid(T.funnel_events(spark, base)) + invalid(a)


@pytest.mark.parametrize("running", [True, False])
def test_a_late_signup_releases_its_events(spark, dirs, running):
    src, out = dirs
    day = "timestamp_ntz'2024-01-01 00:00:00'"

    def add_events(*rows):
        _add(spark.createDataFrame(rows, "expert_id long, event_name string").selectExpr("*", f"{day} AS event_timestamp"), src, "funnel_events")

    def add_signup(expert_id):
        row = f"{expert_id}L AS expert_id", f"{day} AS signup_date", *[f"'x' AS {c}" for c in ("signup_source", "utm_campaign", "country", "industry")]
        _add(spark.range(1).selectExpr(*row), src, "experts")

    def found():
        return (
            sorted((r[0], r[1]) for r in J.read_clean_events(spark, out).collect()),
            sorted((r[0], r[1], r[3]) for r in J.read_quarantine(spark, out).collect()),
        )

    add_signup(1)
    add_events((1, "signup"), (2, "signup"), (2, "signup"), (2, "login"), (3, "signup"))
    queries = J.start_stream_event_quarantine(spark, src, out, processing_time="1 second") if running else []

    def catch_up():
        for query in queries:
            query.processAllAvailable()
        if not running:
            J.stream_event_quarantine(spark, src, out)

    try:
        catch_up()
        held = [(2, "login", "unknown_id"), (2, "signup", "unknown_id"), (2, "signup", "unknown_id"), (3, "signup", "unknown_id")]
        assert found() == ([(1, "signup")], held)
        add_signup(2)
        catch_up()
        assert found() == ([(1, "signup"), (2, "signup")], [(2, "login", "unknown_name"), (3, "signup", "unknown_id")])
        add_signup(2)
        add_events((2, "signup"), (2, "profile_started"))
        catch_up()
        assert found()[0] == [(1, "signup"), (2, "profile_started"), (2, "signup")]
    finally:
        for query in queries:
            query.stop()


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    sink = KeyedUpsert(scratch, "t", ["k"])
    sink(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    sink(spark.createDataFrame([(2, 25), (3, 30)], "k int, v int"), 1)
    sink(spark.createDataFrame([(2, 99)], "k int, v int"), 1)
    assert sorted(map(tuple, sink.read(spark).collect())) == [(1, 10), (2, 25), (3, 30)]
    assert sink.committed_batch(spark) == 1


def test_facts_from_stream_state_match_batch(spark):
    base = data_dir(BASE)
    state = J.signups_and_activity(T.experts(spark, base), T.funnel_events(spark, base))
    facts = X.expert_facts(T.experts(spark, base), T.funnel_events(spark, base))
    got = state.filter("has_signup_row = 1").select("expert_id", "activated_at")
    _same(got, facts.select("expert_id", "activated_at"))


def test_sink_keeps_only_its_newest_versions(spark, scratch):
    sink = KeyedUpsert(scratch, "t", ["k"], keep=2)
    for b in range(5):
        sink(spark.createDataFrame([(b, b)], "k int, v int"), b)
    commits = [m for m in os.listdir(os.path.join(scratch, "t", "_published")) if not m.startswith(".")]
    assert sorted(commits) == [f"{n:020d}" for n in (4, 5)]
    assert sorted(map(tuple, sink.read(spark).collect())) == [(b, b) for b in range(5)]


def test_a_change_rewrites_only_the_buckets_it_touches(spark, scratch):
    sink = KeyedUpsert(scratch, "t", ["k"], keep=1)
    sink(spark.range(200).selectExpr("id AS k", "id AS v"), 0)
    first = set(sink.read(spark).inputFiles())
    sink(spark.createDataFrame([(7, -1)], "k long, v long"), 1)
    second = set(sink.read(spark).inputFiles())
    assert len(first) == sink.table.buckets and len(first - second) == len(second - first) == 1
    assert sink.read(spark).filter("v <> k").collect() == [(7, -1)]

    def files():
        return sum(name.endswith(".parquet") for _, _, names in os.walk(scratch) for name in names)

    # batches that touch every bucket leave the same number of files each time
    counts = []
    for batch in range(2, 6):
        sink(spark.range(200).selectExpr("id AS k", f"{batch} AS v"), batch)
        counts.append(files())
    assert set(counts) == {sink.table.buckets}


def test_continuous_run_picks_up_new_files(spark, dirs):
    src, out = dirs
    spend = T.daily_channel_spend(spark, data_dir(BASE))
    a, b, c = _pieces(spend)
    _add(a, src, "daily_channel_spend")
    (query,) = J.start_stream_daily_spend_totals(spark, src, out, processing_time="1 second")
    try:
        query.processAllAvailable()
        _add(b, src, "daily_channel_spend")
        query.processAllAvailable()
        _add(c, src, "daily_channel_spend")
        query.processAllAvailable()
    finally:
        query.stop()
    got = J._committed(spark, J._spend_sink(out), J.SPEND_SCHEMA)
    _same(got, J.daily_spend_totals(spend))
    versions = [v for v in os.listdir(os.path.join(out, "daily_spend_totals")) if v.startswith("v")]
    assert 1 <= len(versions) <= 3


def test_channel_report_stream_absorbs_late_signups_and_payouts(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    spark.read.parquet(T.table_path(base, "daily_channel_spend")).write.parquet(os.path.join(src, "daily_channel_spend.parquet"))
    ex = _pieces(T.experts(spark, base))
    pay = _pieces(T.engagements(spark, base))
    _add(T.funnel_events(spark, base), src, "funnel_events")
    _add(pay[0], src, "engagements")
    _add(ex[0], src, "experts")
    J.stream_channel_performance(spark, src, out)
    _add(ex[1], src, "experts")
    _add(ex[2], src, "experts")
    _add(pay[1], src, "engagements")
    _add(pay[2], src, "engagements")
    _same(J.stream_channel_performance(spark, src, out), reports.report_channel_performance(spark, base))


def test_campaign_stream_absorbs_late_signups_and_payouts(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    spark.read.parquet(T.table_path(base, "daily_channel_spend")).write.parquet(os.path.join(src, "daily_channel_spend.parquet"))
    ex = _pieces(T.experts(spark, base))
    pay = _pieces(T.engagements(spark, base))
    ev = _pieces(T.funnel_events(spark, base))
    _add(ev[0], src, "funnel_events")
    _add(pay[0], src, "engagements")
    _add(ex[0], src, "experts")
    J.stream_campaign_analysis(spark, src, out)
    _add(ex[1], src, "experts")
    _add(ev[1], src, "funnel_events")
    _add(pay[1], src, "engagements")
    J.stream_campaign_analysis(spark, src, out)
    _add(ex[2], src, "experts")
    _add(ev[2], src, "funnel_events")
    _add(pay[2], src, "engagements")
    _same(J.stream_campaign_analysis(spark, src, out), reports.report_campaign_analysis(spark, base))


def test_period_stream_absorbs_late_signups_and_events(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    ex = _pieces(T.experts(spark, base))
    ev = _pieces(T.funnel_events(spark, base))
    _add(ev[0], src, "funnel_events")
    _add(ex[0], src, "experts")
    J.stream_period_over_period(spark, src, out)
    _add(ex[1], src, "experts")
    _add(ev[1], src, "funnel_events")
    J.stream_period_over_period(spark, src, out)
    _add(ex[2], src, "experts")
    _add(ev[2], src, "funnel_events")
    _same(J.stream_period_over_period(spark, src, out), reports.report_period_over_period(spark, base))


def test_funnel_report_stream_absorbs_late_events(spark, dirs):
    src, out = dirs
    base = data_dir(BASE)
    spark.read.parquet(T.table_path(base, "experts")).write.parquet(os.path.join(src, "experts.parquet"))
    ev = _pieces(T.funnel_events(spark, base))
    _add(ev[0], src, "funnel_events")
    J.stream_funnel_conversion(spark, src, out)
    _add(ev[1], src, "funnel_events")
    _add(ev[2], src, "funnel_events")
    _same(J.stream_funnel_conversion(spark, src, out), reports.report_funnel_conversion(spark, base))


@pytest.mark.parametrize("late", ["experts", "daily_channel_spend"])
def test_running_streams_see_table_rows_added_later(spark, dirs, late):
    src, out = dirs
    tables = {name: T.read_table(spark, data_dir(BASE), name) for name in ("experts", "funnel_events", "engagements", "daily_channel_spend")}
    halves = {name: _pieces(table, 2) for name, table in tables.items()}
    for name, (first, _) in halves.items():
        _add(first, src, name)
    start, finish, batch = {
        "experts": (J.start_stream_funnel_stage_counts, J.stream_funnel_stage_counts, reports.funnel_conversion_rates),
        "daily_channel_spend": (J.start_stream_channel_performance, J.stream_channel_performance, reports.report_channel_performance),
    }[late]
    (query,) = start(spark, src, out, processing_time="1 second")
    try:
        query.processAllAvailable()
        for name in ("daily_channel_spend", "experts", "engagements", "funnel_events"):
            _add(halves[name][1], src, name)
        query.processAllAvailable()
    finally:
        query.stop()
    got = finish(spark, src, out)
    _same(got, batch(spark, data_dir(BASE)).select(*got.columns))



def test_known_ids_of_streamed_events_are_not_sent_through_the_driver(spark, dirs, capsys):
    src, out = dirs
    day = "timestamp_ntz'2024-01-01 00:00:00'"
    signup = [f"{day} AS signup_date", *[f"'x' AS {c}" for c in ("signup_source", "utm_campaign", "country", "industry")]]
    _add(spark.range(1).selectExpr("id AS expert_id", *signup), src, "experts")
    _add(spark.range(1).selectExpr("id AS expert_id", "'signup' AS event_name", f"{day} AS event_timestamp"), src, "funnel_events")
    queries = J.start_stream_event_quarantine(spark, src, out)
    J._finish(queries)
    capsys.readouterr()
    queries[1].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_event_quarantine_keeps_one_state_store_for_each_partition(spark, dirs):
    src, out = dirs
    day = "timestamp_ntz'2024-01-01 00:00:00'"
    signup = [f"{day} AS signup_date", *[f"'x' AS {c}" for c in ("signup_source", "utm_campaign", "country", "industry")]]
    # made-up rows: the same signup delivered three times, one good event and one with a wrong name
    _add(spark.range(3).selectExpr("7L AS expert_id", *signup), src, "experts")
    _add(spark.range(2).selectExpr("7L AS expert_id", "if(id = 0, 'signup', 'Signup') AS event_name", f"{day} AS event_timestamp"), src, "funnel_events")
    queries = J.start_stream_event_quarantine(spark, src, out)
    J._finish(queries)
    states = [[state for state in query.lastProgress.stateOperators] for query in queries]
    assert [len(s) for s in states] == [3, 0, 0]
    assert all(state.numStateStoreInstances == state.numShufflePartitions for state in states[0])
    assert [r.event_name for r in J.read_clean_events(spark, out).collect()] == ["signup"]
    assert [(r.event_name, r.issue) for r in J.read_quarantine(spark, out).collect()] == [("Signup", "unknown_name")]
