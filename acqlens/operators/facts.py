"""Per-expert facts shared by every report.

Each report needs the same few facts about an expert: which funnel stages it
reached, whether it was rejected, when it first completed an engagement and
what it was paid.  Events and payouts are reduced to one row per expert
*before* any join.  Every aggregate here is algebraic (max, min, count, sum),
so Spark combines rows map-side and a very active expert (even one holding a
large share of all events) becomes a single row before the shuffle.  The
joins that follow are all on ``expert_id``; the aggregated sides come out
hash-partitioned on that key, so the joins add no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V

# Output column of each stage flag, by event name.
STAGE_FLAG_COLUMNS: dict[str, str] = {
    V.SIGNUP: "has_signup",
    V.PROFILE_STARTED: "has_profile_started",
    V.PROFILE_COMPLETED: "has_profile_completed",
    V.VERIFICATION_SUBMITTED: "has_verification_submitted",
    V.VERIFICATION_APPROVED: "has_verification_approved",
    V.FIRST_ENGAGEMENT: "has_first_engagement",
}

EXPERT_DIMENSIONS = ("expert_id", "signup_date", "signup_source", "utm_campaign", "country", "industry")


def distinct_experts(experts: DataFrame) -> DataFrame:
    """One row per non-null ``expert_id``; repeated deliveries collapse.

    Rows sharing an id are identical copies, so keeping any one is exact.
    The de-duplication groups by ``expert_id`` alone, with a map-side partial
    step, so a row delivered many times is collapsed before it is shuffled and
    the result is already hash-partitioned on the key every later join uses.
    (The kept string columns make it a sort-based aggregate; grouping on all
    columns would hash-aggregate but then need a second shuffle on the id.)
    """
    return experts.filter(F.col("expert_id").isNotNull()).dropDuplicates(["expert_id"])


def funnel_rows(events: DataFrame) -> DataFrame:
    """Events with a known id and an exact funnel name (the only rows any report reads)."""
    return events.filter(F.col("expert_id").isNotNull() & F.col("event_name").isin(list(V.FUNNEL_EVENT_NAMES)))


def _is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def event_facts(events: DataFrame) -> DataFrame:
    """One row per expert id seen in funnel events, with stage flags and activation facts.

    Columns: ``expert_id``, the six ``has_*`` flags, ``was_rejected`` (0/1),
    ``activated_at`` (earliest non-null engagement time), ``engagement_events``,
    ``first_rejected_at`` and ``rejection_events``.
    """
    aggs = [F.max(C.flag(_is(name))).alias(flag_col) for name, flag_col in STAGE_FLAG_COLUMNS.items()]
    aggs += [
        F.max(C.flag(_is(V.REJECTION))).alias("was_rejected"),
        F.min(F.when(_is(V.FIRST_ENGAGEMENT), F.col("event_timestamp"))).alias("activated_at"),
        F.count(F.when(_is(V.FIRST_ENGAGEMENT), F.lit(1))).alias("engagement_events"),
        F.min(F.when(_is(V.REJECTION), F.col("event_timestamp"))).alias("first_rejected_at"),
        F.count(F.when(_is(V.REJECTION), F.lit(1))).alias("rejection_events"),
    ]
    return funnel_rows(events).groupBy("expert_id").agg(*aggs)


def rejected_experts(events: DataFrame) -> DataFrame:
    """Distinct experts with a rejection at any time, with the first rejection time and count."""
    rej = events.filter(F.col("expert_id").isNotNull() & _is(V.REJECTION))
    return rej.groupBy("expert_id").agg(
        F.min("event_timestamp").alias("first_rejected_at"),
        F.count(F.lit(1)).alias("rejection_events"),
    )


def first_activation(events: DataFrame) -> DataFrame:
    """Earliest engagement time per expert (rejection not considered) and the number of engagement rows."""
    eng = events.filter(F.col("expert_id").isNotNull() & _is(V.FIRST_ENGAGEMENT))
    return eng.groupBy("expert_id").agg(
        F.min("event_timestamp").alias("activated_at"),
        F.count(F.lit(1)).alias("engagement_events"),
    )


def activated_experts(events: DataFrame) -> DataFrame:
    """Experts with an engagement event and no rejection event (event times and order ignored)."""
    rows = events.filter(F.col("expert_id").isNotNull() & F.col("event_name").isin(V.FIRST_ENGAGEMENT, V.REJECTION))
    flags = rows.groupBy("expert_id").agg(
        F.max(C.flag(_is(V.FIRST_ENGAGEMENT))).alias("engaged"),
        F.max(C.flag(_is(V.REJECTION))).alias("rejected"),
    )
    return flags.filter((F.col("engaged") == 1) & (F.col("rejected") == 0)).select("expert_id")


def null_id_rejection(events: DataFrame) -> Column:
    """Scalar column: true when some rejection event carries a NULL expert id.

    Under SQL's ``NOT IN`` semantics such a row makes every "not rejected"
    test unknown, so no expert counts as activated.  Evaluated once as a
    scalar subquery.
    """
    return events.filter(F.col("expert_id").isNull() & _is(V.REJECTION)).exists()


def expert_ltv(engagements: DataFrame) -> DataFrame:
    """Lifetime payouts per expert id of the payout table, with the number of non-null payouts.

    ``total_payout`` is NULL when every amount of the id is NULL; repeated
    rows are separate payouts.  There is no date filter.
    """
    return engagements.filter(F.col("expert_id").isNotNull()).groupBy("expert_id").agg(
        F.sum("payout_amount").cast(C.MONEY_TYPE).alias("total_payout"),
        F.count("payout_amount").alias("payout_count"),
    )


def expert_facts(
    experts: DataFrame,
    events: DataFrame,
    engagements: DataFrame | None = None,
    *,
    null_aware_rejection: bool = False,
) -> DataFrame:
    """One row per distinct expert with dimensions, stage flags, activation and payouts.

    ``is_activated`` is 1 for an expert with an engagement event (its time
    may be NULL) and no rejection.  ``days_to_activate`` is the signed
    fractional days from signup to the earliest non-null engagement time, set
    only for activated experts.  ``total_payout`` (when payouts are given) is
    the sum of non-null payouts, 0 if none.  Events and payouts of ids
    missing from ``experts`` are ignored.

    ``null_aware_rejection`` reproduces the SQL ``NOT IN`` test, under which a
    rejection event with a NULL id cancels every activation.
    """
    cancel = null_id_rejection(events) if null_aware_rejection else None
    ltv = expert_ltv(engagements) if engagements is not None else None
    return combine_facts(distinct_experts(experts), event_facts(events), ltv, cancel)


def combine_facts(
    base: DataFrame, events_per_expert: DataFrame, ltv: DataFrame | None = None, cancel: Column | None = None
) -> DataFrame:
    """Join distinct experts with per-expert event facts (and payouts) and derive activation.

    ``events_per_expert`` has the columns of :func:`event_facts` and ``ltv``
    those of :func:`expert_ltv`; both are keyed by ``expert_id``, so the two
    left joins run on one co-partitioned key.  ``cancel`` is a boolean column
    that, when true, cancels every activation.
    """
    out = base.join(events_per_expert, "expert_id", "left")
    fill = {c: 0 for c in [*STAGE_FLAG_COLUMNS.values(), "was_rejected", "engagement_events", "rejection_events"]}
    out = out.fillna(fill)
    engaged_ok = (F.col("has_first_engagement") == 1) & (F.col("was_rejected") == 0)
    if cancel is not None:
        engaged_ok = engaged_ok & ~cancel
    out = out.withColumn("is_activated", C.flag(engaged_ok))
    out = out.withColumn(
        "days_to_activate",
        F.when(F.col("is_activated") == 1, C.elapsed_days("signup_date", "activated_at")),
    )
    if ltv is not None:
        out = out.join(ltv.select("expert_id", "total_payout", "payout_count"), "expert_id", "left").withColumn(
            "total_payout", F.coalesce(F.col("total_payout"), F.lit(0).cast(C.MONEY_TYPE))
        ).withColumn("payout_count", F.coalesce(F.col("payout_count"), F.lit(0).cast("bigint")))
    return out


MART_COLUMNS = (
    *EXPERT_DIMENSIONS,
    *STAGE_FLAG_COLUMNS.values(),
    "was_rejected",
    "is_activated",
    "activated_at",
    "days_to_activate",
    "total_payout",
)


def mart_table(facts: DataFrame) -> DataFrame:
    """The published per-expert fact table's columns, in order and with their types."""
    ints = [*STAGE_FLAG_COLUMNS.values(), "was_rejected", "is_activated"]
    return facts.select(*[F.col(c).cast("int").alias(c) if c in ints else F.col(c) for c in MART_COLUMNS])


def expert_facts_table(experts: DataFrame, events: DataFrame, engagements: DataFrame) -> DataFrame:
    """The published per-expert fact table computed from the three input tables."""
    return mart_table(expert_facts(experts, events, engagements))


def merge_event_facts(*parts: DataFrame) -> DataFrame:
    """Combine several :func:`event_facts` results into one row per expert.

    Every column is a max, min or sum of its parts, so facts aggregated batch
    by batch and merged here equal the facts of all batches' events at once.
    """
    aggs = [F.max(c).alias(c) for c in [*STAGE_FLAG_COLUMNS.values(), "was_rejected"]]
    aggs += [
        F.min("activated_at").alias("activated_at"),
        F.sum("engagement_events").alias("engagement_events"),
        F.min("first_rejected_at").alias("first_rejected_at"),
        F.sum("rejection_events").alias("rejection_events"),
    ]
    return _union(parts).groupBy("expert_id").agg(*aggs)


def merge_ltv(*parts: DataFrame) -> DataFrame:
    """Combine several :func:`expert_ltv` results; ``total_payout`` stays NULL only when every part is NULL."""
    return _union(parts).groupBy("expert_id").agg(
        F.sum("total_payout").cast(C.MONEY_TYPE).alias("total_payout"),
        F.sum("payout_count").alias("payout_count"),
    )


def merge_experts(*parts: DataFrame) -> DataFrame:
    """Distinct experts over several deliveries of signup rows."""
    return distinct_experts(_union([p.select(*EXPERT_DIMENSIONS) for p in parts]))


def _union(parts) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
