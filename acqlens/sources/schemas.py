"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) keeps every job's
types stable and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

EXPERTS = T.StructType(
    [
        T.StructField("expert_id", T.LongType()),
        T.StructField("signup_date", T.TimestampNTZType()),
        T.StructField("signup_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

FUNNEL_EVENTS = T.StructType(
    [
        T.StructField("expert_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
    ]
)

ENGAGEMENTS = T.StructType(
    [
        T.StructField("expert_id", T.LongType()),
        T.StructField("payout_amount", T.DecimalType(18, 2)),
    ]
)

DATED_PAYOUTS = T.StructType([*ENGAGEMENTS.fields, T.StructField("payout_date", T.DateType())])

DAILY_CHANNEL_SPEND = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("spend_usd", T.DecimalType(18, 2)),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "experts": EXPERTS,
    "funnel_events": FUNNEL_EVENTS,
    "engagements": ENGAGEMENTS,
    "dated_payouts": DATED_PAYOUTS,
    "daily_channel_spend": DAILY_CHANNEL_SPEND,
}
