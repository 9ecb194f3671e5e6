"""The streaming jobs.

Every job has two entry points:

* ``start_<job>(spark, base_dir, out_dir, processing_time=None)`` starts the
  streaming queries and returns them.  With ``processing_time`` (for example
  ``"1 minute"``) they run until stopped; without it they process every row
  available now and stop, which suits a scheduled catch-up run.  ``out_dir``
  holds the checkpoints and the results together, so a restart with the same
  folder resumes from the saved progress.
* ``<job>(spark, base_dir, out_dir=None)`` runs a catch-up to completion and
  returns the committed result.

The per-key state of every aggregation lives in Spark's state store.  When
the session has not chosen a state store provider, the jobs use RocksDB,
which keeps state on local disk instead of the JVM heap and so holds one
row per expert at any scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import cohorts, comparison, economics, funnel, validation
from acqlens.operators import facts as X
from acqlens.sources import storage
from acqlens.sources import tables as T
from acqlens.streaming.sinks import KeyedUpsert
from acqlens.streaming.sources import read_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
JOIN_STATE = "spark.sql.streaming.join.stateFormatVersion"


def _prepare(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the application configured a provider itself."""
    configured = spark.sparkContext.getConf().contains(PROVIDER)
    current = spark.conf.get(PROVIDER, None) or ""
    if not configured and (not current or "HDFSBacked" in current):
        spark.conf.set(PROVIDER, ROCKSDB)
        current = ROCKSDB
    if current == ROCKSDB and not spark.sparkContext.getConf().contains(JOIN_STATE):
        # one RocksDB instance for each partition of a join instead of four; a restarted query keeps the form it began with
        spark.conf.set(JOIN_STATE, "3")


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return (out_dir or f"{storage.table_root(spark)}/{name}-{storage.new_version()}").rstrip("/")


def _start(writer, out: str, query: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out}/_checkpoints/{query}")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _upsert_query(
    df: DataFrame, sink: KeyedUpsert, out: str, query: str, processing_time: str | None
) -> StreamingQuery:
    return _start(df.writeStream.outputMode("update").foreachBatch(sink), out, query, processing_time)


def _finish(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _committed(spark: SparkSession, sink: KeyedUpsert, schema: str, part: str = "table") -> DataFrame:
    out = sink.read(spark, part)
    if out is None:
        return spark.createDataFrame([], schema)
    names = [f.split(" ")[0] for f in schema.split(", ")]
    return out.select(*names)


# --- daily spend -------------------------------------------------------------------------------

SPEND_SCHEMA = "date date, channel string, spend_usd decimal(28,2), impressions bigint, clicks bigint, row_count bigint"


def daily_spend_totals(spend: DataFrame) -> DataFrame:
    """Spend, impressions, clicks and rows per day and channel (0 when every value is NULL)."""
    return spend.groupBy("date", "channel").agg(
        F.coalesce(F.sum("spend_usd"), F.lit(0)).cast(C.MONEY_TYPE).alias("spend_usd"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.count(F.lit(1)).alias("row_count"),
    )


def _spend_sink(out: str) -> KeyedUpsert:
    return KeyedUpsert(out, "daily_spend_totals", ["date", "channel"])


def start_stream_daily_spend_totals(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep daily totals per channel current; rows for old days update their day."""
    _prepare(spark)
    totals = daily_spend_totals(read_stream(spark, base_dir, "daily_channel_spend"))
    return [_upsert_query(totals, _spend_sink(out_dir), out_dir, "daily_spend_totals", processing_time)]


def stream_daily_spend_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_daily_spend_totals", out_dir)
    _finish(start_stream_daily_spend_totals(spark, base_dir, out))
    return _committed(spark, _spend_sink(out), SPEND_SCHEMA)


# --- payouts per expert ------------------------------------------------------------------------

PAYOUT_SCHEMA = "expert_id bigint, total_payout decimal(28,2), payout_count bigint"


def _payout_sink(out: str) -> KeyedUpsert:
    return KeyedUpsert(out, "expert_payout_totals", ["expert_id"])


def start_stream_expert_payout_totals(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Accumulate lifetime payouts per expert; every input row counts once, repeats included."""
    _prepare(spark)
    totals = X.expert_ltv(read_stream(spark, base_dir, "engagements"))
    return [_upsert_query(totals, _payout_sink(out_dir), out_dir, "expert_payout_totals", processing_time)]


def stream_expert_payout_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_expert_payout_totals", out_dir)
    _finish(start_stream_expert_payout_totals(spark, base_dir, out))
    return _committed(spark, _payout_sink(out), PAYOUT_SCHEMA)


# --- signups per day and source ----------------------------------------------------------------

SIGNUP_SCHEMA = "signup_day date, signup_source string, signups bigint"


def _signup_sink(out: str) -> KeyedUpsert:
    return KeyedUpsert(out, "daily_signups", ["signup_day", "signup_source"])


def start_stream_daily_signups_by_source(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Distinct signups per signup day and source; a re-delivered signup row is dropped by its id."""
    _prepare(spark)
    signups = read_stream(spark, base_dir, "experts").dropDuplicates(["expert_id"])
    counts = signups.groupBy(F.to_date("signup_date").alias("signup_day"), "signup_source").agg(
        F.count("expert_id").alias("signups")
    )
    return [_upsert_query(counts, _signup_sink(out_dir), out_dir, "daily_signups", processing_time)]


def stream_daily_signups_by_source(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_daily_signups_by_source", out_dir)
    _finish(start_stream_daily_signups_by_source(spark, base_dir, out))
    return _committed(spark, _signup_sink(out), SIGNUP_SCHEMA)


# --- activation state per expert ---------------------------------------------------------------

ACTIVATION_SCHEMA = "expert_id bigint, activated_at timestamp_ntz, was_rejected boolean, is_activated boolean"


def activation_state(events: DataFrame) -> DataFrame:
    """Per expert with an engagement or rejection event: earliest engagement time, rejected, activated."""
    is_eng = F.col("event_name") == F.lit(V.FIRST_ENGAGEMENT)
    is_rej = F.col("event_name") == F.lit(V.REJECTION)
    rows = events.filter(F.col("expert_id").isNotNull() & (is_eng | is_rej))
    state = rows.groupBy("expert_id").agg(
        F.min(F.when(is_eng, F.col("event_timestamp"))).alias("activated_at"),
        F.max(is_rej).alias("was_rejected"),
        F.max(is_eng).alias("_engaged"),
    )
    return state.select(
        "expert_id", "activated_at", "was_rejected", (F.col("_engaged") & ~F.col("was_rejected")).alias("is_activated")
    )


def _activation_sink(out: str) -> KeyedUpsert:
    return KeyedUpsert(out, "activation_state", ["expert_id"])


def start_stream_first_activation_state(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Upsert each expert's activation state; an earlier late engagement or a late rejection revises it."""
    _prepare(spark)
    state = activation_state(read_stream(spark, base_dir, "funnel_events"))
    return [_upsert_query(state, _activation_sink(out_dir), out_dir, "activation_state", processing_time)]


def stream_first_activation_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_first_activation_state", out_dir)
    _finish(start_stream_first_activation_state(spark, base_dir, out))
    return _committed(spark, _activation_sink(out), ACTIVATION_SCHEMA)


# --- funnel stage counts -----------------------------------------------------------------------

STAGE_SCHEMA = "time_period string, sort_order int, stage string, experts_reached bigint"


def _stage_counts_from(experts: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def derive(event_state: DataFrame) -> DataFrame:
        facts = X.combine_facts(X.distinct_experts(experts()), event_state)
        rates = funnel.conversion_rates(None, None, facts=facts)
        return rates.select("time_period", "sort_order", "stage", "experts_reached")

    return derive


def _stage_sink(out: str, experts: Callable[[], DataFrame]) -> KeyedUpsert:
    return KeyedUpsert(out, "funnel_stage_counts", ["expert_id"], derive=_stage_counts_from(experts))


def start_stream_funnel_stage_counts(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep per-expert stage flags current from the event stream and recount the stages per period.

    A rejection arriving after an approval or engagement flips the expert's
    flags, and the recount removes it from the last two stages.
    """
    _prepare(spark)
    flags = X.event_facts(read_stream(spark, base_dir, "funnel_events"))
    sink = _stage_sink(out_dir, lambda: T.experts(spark, base_dir))
    return [_upsert_query(flags, sink, out_dir, "funnel_stage_counts", processing_time)]


def stream_funnel_stage_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_funnel_stage_counts", out_dir)
    _finish(start_stream_funnel_stage_counts(spark, base_dir, out))
    return _committed(spark, _stage_sink(out, lambda: T.experts(spark, base_dir)), STAGE_SCHEMA, "result")


def _funnel_report_from(experts: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def derive(event_state: DataFrame) -> DataFrame:
        return funnel.funnel_conversion(None, None, facts=X.combine_facts(X.distinct_experts(experts()), event_state))

    return derive


def _funnel_sink(out: str, experts: Callable[[], DataFrame]) -> KeyedUpsert:
    return KeyedUpsert(out, "funnel_conversion", ["expert_id"], derive=_funnel_report_from(experts))


def start_stream_funnel_conversion(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep the funnel report (stages by period, source, country and industry) current from the event stream.

    The per-expert stage flags are the same state as the overall stage
    counts; signups are read as a table when each micro-batch recounts.
    """
    _prepare(spark)
    flags = X.event_facts(read_stream(spark, base_dir, "funnel_events"))
    sink = _funnel_sink(out_dir, lambda: T.experts(spark, base_dir))
    return [_upsert_query(flags, sink, out_dir, "funnel_conversion", processing_time)]


def stream_funnel_conversion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The funnel report after every event available has streamed in."""
    out = _out(spark, "stream_funnel_conversion", out_dir)
    _finish(start_stream_funnel_conversion(spark, base_dir, out))
    experts = T.experts(spark, base_dir)
    committed = _funnel_sink(out, lambda: experts).read(spark, "result")
    if committed is None:
        empty_events = spark.createDataFrame([], T.funnel_events(spark, base_dir).schema)
        return funnel.funnel_conversion(experts, empty_events)
    return committed


# --- weekly cohort activation ------------------------------------------------------------------

COHORT_SCHEMA = "signup_week timestamp_ntz, cohort_size bigint, activated_count bigint, activation_rate_pct double"


def signups_and_activity(experts: DataFrame, events: DataFrame, *, with_engaged: bool = False) -> DataFrame:
    """Signup rows and lifecycle events as one stream of per-expert partial facts.

    Signup rows carry the dimensions, events carry engagement time and
    rejection.  Aggregated by ``expert_id`` the two meet whichever arrives
    first, without a stream-stream join and its buffered state on both sides.
    ``with_engaged`` also keeps whether any engagement event arrived, which
    counts as activation even when its time is missing.
    """
    is_eng = F.col("event_name") == F.lit(V.FIRST_ENGAGEMENT)
    is_rej = F.col("event_name") == F.lit(V.REJECTION)
    signup_part = experts.select(
        "expert_id",
        "signup_date",
        "signup_source",
        F.lit(1).alias("has_signup_row"),
        F.lit(None).cast("timestamp_ntz").alias("activated_at"),
        F.lit(0).alias("was_rejected"),
        *([F.lit(0).alias("engaged")] if with_engaged else []),
    )
    event_part = events.filter(F.col("expert_id").isNotNull() & (is_eng | is_rej)).select(
        "expert_id",
        F.lit(None).cast("timestamp_ntz").alias("signup_date"),
        F.lit(None).cast("string").alias("signup_source"),
        F.lit(0).alias("has_signup_row"),
        F.when(is_eng, F.col("event_timestamp")).alias("activated_at"),
        C.flag(is_rej).alias("was_rejected"),
        *([C.flag(is_eng).alias("engaged")] if with_engaged else []),
    )
    # copies of a signup row are identical, so max picks its values
    return signup_part.unionByName(event_part).groupBy("expert_id").agg(
        F.max("signup_date").alias("signup_date"),
        F.max("signup_source").alias("signup_source"),
        F.max("has_signup_row").alias("has_signup_row"),
        F.min("activated_at").alias("activated_at"),
        F.max("was_rejected").alias("was_rejected"),
        *([F.max("engaged").alias("engaged")] if with_engaged else []),
    )


def _cohorts_from(state: DataFrame) -> DataFrame:
    return cohorts.weekly_activation(state.filter(F.col("has_signup_row") == 1))


def _cohort_sink(out: str) -> KeyedUpsert:
    return KeyedUpsert(out, "weekly_cohort_activation", ["expert_id"], derive=_cohorts_from)


def start_stream_weekly_cohort_activation(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep weekly cohort sizes and 60-day activations current from both streams."""
    _prepare(spark)
    state = signups_and_activity(read_stream(spark, base_dir, "experts"), read_stream(spark, base_dir, "funnel_events"))
    return [_upsert_query(state, _cohort_sink(out_dir), out_dir, "weekly_cohort_activation", processing_time)]


def stream_weekly_cohort_activation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_weekly_cohort_activation", out_dir)
    _finish(start_stream_weekly_cohort_activation(spark, base_dir, out))
    return _committed(spark, _cohort_sink(out), COHORT_SCHEMA, "result")


# --- period over period ------------------------------------------------------------------------


def _period_report_from(state: DataFrame) -> DataFrame:
    activated = (F.col("engaged") == 1) & (F.col("was_rejected") == 0)
    facts = state.filter(F.col("has_signup_row") == 1).select(
        "expert_id",
        "signup_date",
        "signup_source",
        C.flag(activated).alias("is_activated"),
        F.when(activated, C.elapsed_days("signup_date", "activated_at")).alias("days_to_activate"),
    )
    return comparison.period_over_period(None, None, facts=facts)


def _period_sink(out: str) -> KeyedUpsert:
    return KeyedUpsert(out, "period_over_period", ["expert_id"], derive=_period_report_from)


def start_stream_period_over_period(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep the quarterly activation comparison and its z-test current as signups and events stream in."""
    _prepare(spark)
    state = signups_and_activity(
        read_stream(spark, base_dir, "experts"), read_stream(spark, base_dir, "funnel_events"), with_engaged=True
    )
    return [_upsert_query(state, _period_sink(out_dir), out_dir, "period_over_period", processing_time)]


def stream_period_over_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarterly activation comparison after every signup and event available has streamed in."""
    out = _out(spark, "stream_period_over_period", out_dir)
    _finish(start_stream_period_over_period(spark, base_dir, out))
    committed = _period_sink(out).read(spark, "result")
    if committed is None:
        empty = spark.createDataFrame(
            [], "expert_id bigint, signup_date timestamp_ntz, signup_source string, is_activated int, "
            "days_to_activate double"
        )
        return comparison.period_over_period(None, None, facts=empty)
    return committed


# --- event validation --------------------------------------------------------------------------

EVENT_SCHEMA = "expert_id bigint, event_name string, event_timestamp timestamp_ntz"


def start_stream_event_quarantine(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Publish clean funnel events once each and quarantine every other row with its reason.

    Signups are a stream as well, and the two meet in a join whose state holds
    each event until its expert signs up; a signup that arrives later releases
    the events that waited for it.  An event already seen is recognised by the
    streaming de-duplication and not published again.

    All outputs are Parquet file sinks, whose commit log makes them exactly
    once across restarts.  The quarantine keeps a row as it was judged on
    arrival; :func:`read_quarantine` takes later signups into account.
    """
    _prepare(spark)
    events = read_stream(spark, base_dir, "funnel_events")
    signups = read_stream(spark, base_dir, "experts").select("expert_id").filter(F.col("expert_id").isNotNull())
    distinct = X.funnel_rows(events).dropDuplicates(validation.EVENT_COLUMNS)
    waiting = validation.spread_over_ids(distinct, "event_name", "event_timestamp")
    clean = waiting.join(validation.repeat_ids(signups.dropDuplicates(["expert_id"])), ["expert_id", "_spread"]).select(*validation.EVENT_COLUMNS)
    judged = validation.classify_events(events, T.experts(spark, base_dir))
    outputs = {"clean": clean, "quarantine": judged.filter(F.col("issue").isNotNull()), "signup_ids": signups}
    return [
        _start(rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}"), out_dir, name, processing_time)
        for name, rows in outputs.items()
    ]


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{out_dir}/clean")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows with the reason that holds now.

    Rows of an id that has signed up since they arrived are no longer there,
    unless their event name isn't one of the funnel's.
    """
    rows = spark.read.schema(f"{EVENT_SCHEMA}, issue string").parquet(f"{out_dir}/quarantine")
    signups = spark.read.schema("expert_id bigint").parquet(f"{out_dir}/signup_ids").distinct().withColumn("_signed_up", F.lit(True))
    late = (F.col("issue") == "unknown_id") & F.col("_signed_up").isNotNull()
    is_funnel = F.col("event_name").isin(list(V.FUNNEL_EVENT_NAMES))
    judged = rows.join(signups, "expert_id", "left").filter(~(late & is_funnel))
    return judged.select(*validation.EVENT_COLUMNS, F.when(late, F.lit("unknown_name")).otherwise(F.col("issue")).alias("issue"))


def stream_event_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_event_quarantine", out_dir)
    _finish(start_stream_event_quarantine(spark, base_dir, out))
    return read_clean_events(spark, out)


# --- channel performance -----------------------------------------------------------------------


def signups_activity_and_payouts(
    experts: DataFrame, events: DataFrame, engagements: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Signup rows, lifecycle events and payouts as per-expert partial facts, aggregated per expert.

    Each input contributes the columns it knows and neutral values for the
    rest; aggregated by ``expert_id`` they meet in whatever order they
    arrive.  Payout rows each count, repeats included.  ``carry`` names
    further signup columns (string typed) kept per expert.
    """
    is_eng = F.col("event_name") == F.lit(V.FIRST_ENGAGEMENT)
    is_rej = F.col("event_name") == F.lit(V.REJECTION)
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_str = F.lit(None).cast("string")
    none_money = F.lit(None).cast(C.MONEY_TYPE)
    zero = F.lit(0)
    carried = [F.col(c) for c in carry]
    not_carried = [none_str.alias(c) for c in carry]
    signup_part = experts.select(
        "expert_id", "signup_date", "signup_source", *carried, F.lit(1).alias("has_signup_row"),
        zero.alias("engaged"), zero.alias("was_rejected"), none_money.alias("payout"), zero.alias("payout_rows"),
    )
    event_part = events.filter(F.col("expert_id").isNotNull() & (is_eng | is_rej)).select(
        "expert_id", none_ts.alias("signup_date"), none_str.alias("signup_source"), *not_carried,
        zero.alias("has_signup_row"),
        C.flag(is_eng).alias("engaged"), C.flag(is_rej).alias("was_rejected"), none_money.alias("payout"),
        zero.alias("payout_rows"),
    )
    payout_part = engagements.filter(F.col("expert_id").isNotNull()).select(
        "expert_id", none_ts.alias("signup_date"), none_str.alias("signup_source"), *not_carried,
        zero.alias("has_signup_row"),
        zero.alias("engaged"), zero.alias("was_rejected"), F.col("payout_amount").cast(C.MONEY_TYPE).alias("payout"),
        C.flag(F.col("payout_amount").isNotNull()).alias("payout_rows"),
    )
    # copies of a signup row are identical, so max picks its values
    return signup_part.unionByName(event_part).unionByName(payout_part).groupBy("expert_id").agg(
        F.max("signup_date").alias("signup_date"),
        F.max("signup_source").alias("signup_source"),
        *[F.max(c).alias(c) for c in carry],
        F.max("has_signup_row").alias("has_signup_row"),
        F.max("engaged").alias("engaged"),
        F.max("was_rejected").alias("was_rejected"),
        F.sum("payout").cast(C.MONEY_TYPE).alias("total_payout"),
        F.sum("payout_rows").cast("bigint").alias("payout_count"),
    )


def _channel_report_from(spend: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def derive(state: DataFrame) -> DataFrame:
        facts = state.filter(F.col("has_signup_row") == 1).select(
            "expert_id",
            "signup_date",
            "signup_source",
            C.flag((F.col("engaged") == 1) & (F.col("was_rejected") == 0)).alias("is_activated"),
            "total_payout",
        )
        return economics.channel_performance(None, None, None, spend(), facts=facts)

    return derive


def _channel_sink(out: str, spend: Callable[[], DataFrame]) -> KeyedUpsert:
    return KeyedUpsert(out, "channel_performance", ["expert_id"], derive=_channel_report_from(spend))


def start_stream_channel_performance(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep the channel report current as signups, events and payouts stream in; spend is read as a table."""
    _prepare(spark)
    state = signups_activity_and_payouts(
        read_stream(spark, base_dir, "experts"),
        read_stream(spark, base_dir, "funnel_events"),
        read_stream(spark, base_dir, "engagements"),
    )
    sink = _channel_sink(out_dir, lambda: T.daily_channel_spend(spark, base_dir))
    return [_upsert_query(state, sink, out_dir, "channel_performance", processing_time)]


def stream_channel_performance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The channel report after every signup, event and payout available has streamed in."""
    out = _out(spark, "stream_channel_performance", out_dir)
    _finish(start_stream_channel_performance(spark, base_dir, out))
    spend = T.daily_channel_spend(spark, base_dir)
    committed = _channel_sink(out, lambda: spend).read(spark, "result")
    if committed is None:
        empty = spark.createDataFrame([], "expert_id bigint, signup_date timestamp_ntz, signup_source string, "
                                      "is_activated int, total_payout decimal(28,2)")
        return economics.channel_performance(None, None, None, spend, facts=empty)
    return committed


# --- campaign analysis -------------------------------------------------------------------------


def _campaign_report_from(spend: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def derive(state: DataFrame) -> DataFrame:
        facts = state.filter(F.col("has_signup_row") == 1).select(
            "expert_id",
            "signup_date",
            "signup_source",
            "utm_campaign",
            C.flag((F.col("engaged") == 1) & (F.col("was_rejected") == 0)).alias("is_activated"),
            "total_payout",
        )
        return economics.campaign_analysis(None, None, None, spend(), facts=facts)

    return derive


def _campaign_sink(out: str, spend: Callable[[], DataFrame]) -> KeyedUpsert:
    return KeyedUpsert(out, "campaign_analysis", ["expert_id"], derive=_campaign_report_from(spend))


def start_stream_campaign_analysis(
    spark: SparkSession, base_dir: str, out_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Keep campaign economics, rankings and top-3 labels current as signups, events and payouts stream in.

    Per-expert state (campaign tag, activation, payouts) lives in the state
    store; each micro-batch upserts the changed experts and recomputes the
    small per-campaign result against spend read as a table, so the labels
    follow new data at the next trigger.
    """
    _prepare(spark)
    state = signups_activity_and_payouts(
        read_stream(spark, base_dir, "experts"),
        read_stream(spark, base_dir, "funnel_events"),
        read_stream(spark, base_dir, "engagements"),
        carry=("utm_campaign",),
    )
    sink = _campaign_sink(out_dir, lambda: T.daily_channel_spend(spark, base_dir))
    return [_upsert_query(state, sink, out_dir, "campaign_analysis", processing_time)]


def stream_campaign_analysis(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The campaign report after every signup, event and payout available has streamed in."""
    out = _out(spark, "stream_campaign_analysis", out_dir)
    _finish(start_stream_campaign_analysis(spark, base_dir, out))
    spend = T.daily_channel_spend(spark, base_dir)
    committed = _campaign_sink(out, lambda: spend).read(spark, "result")
    if committed is None:
        empty = spark.createDataFrame([], "expert_id bigint, signup_date timestamp_ntz, signup_source string, "
                                      "utm_campaign string, is_activated int, total_payout decimal(28,2)")
        return economics.campaign_analysis(None, None, None, spend, facts=empty)
    return committed
