"""What one more activated expert costs in a channel, from how weekly activations follow weekly spend."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import cohorts

#: The Monday of the first week compared, and the number of weeks.
FIRST_WEEK = dt.date(2024, 1, 1)
WEEKS = 52
#: A line through fewer weeks has no standard error.
MIN_WEEKS = 3


def channel_spend_response(
    experts: DataFrame | None,
    events: DataFrame | None,
    spend: DataFrame,
    channels: Sequence[str] = V.PAID_CHANNELS,
    first_week: dt.date = FIRST_WEEK,
    weeks: int = WEEKS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Average and marginal cost of an activated expert per channel.

    ``elasticity`` is the slope of the least-squares line of the logarithm of
    a week's activated signups on that of its spend: by how many percent they
    rise with one percent more spend.  The marginal cost is the average cost
    divided by it, and NULL unless it is positive.  Weeks without spend or
    activations are left out, and channels whose spend never differs have no row.
    """
    end = first_week + dt.timedelta(weeks=weeks)
    week = F.trunc("date", "week").alias("week")
    spent = spend.filter(F.col("channel").isin(list(channels)) & (F.col("date") >= F.lit(first_week)) & (F.col("date") < F.lit(end)))
    spent = spent.groupBy("channel", week).agg(F.sum("spend_usd").cast(C.MONEY_TYPE).alias("spend"))
    activated = cohorts.cohort_rows(experts, events, facts=facts).filter(F.col("in_window") == 1).groupBy(
        F.col("signup_source").alias("channel"), F.to_date("signup_week").alias("week")
    ).agg(F.count("*").alias("activated"))
    paired = spent.filter("spend > 0").join(activated, ["channel", "week"])

    # at most ``weeks`` rows a channel; distances from the line are summed themselves, since the usual shortcut cancels out
    channel = Window.partitionBy("channel")
    x, y = F.ln(F.col("spend").cast("double")), F.ln(F.col("activated").cast("double"))
    centred = paired.select("*", (x - F.avg(x).over(channel)).alias("_x"), (y - F.avg(y).over(channel)).alias("_y"))
    slope = C.ratio(F.sum(F.col("_x") * F.col("_y")).over(channel), F.sum(F.col("_x") * F.col("_x")).over(channel))
    fitted = centred.withColumn("elasticity", slope).withColumn("_off", F.col("_y") - F.col("elasticity") * F.col("_x"))
    lines = fitted.groupBy("channel").agg(
        F.count("*").cast("int").alias("weeks"),
        F.sum("spend").cast(C.MONEY_TYPE).alias("total_spend_usd"),
        F.sum("activated").cast("bigint").alias("activated_count"),
        F.first("elasticity").alias("elasticity"),
        F.sqrt(C.ratio(F.sum(F.col("_off") * F.col("_off")), (F.count("*") - 2) * F.sum(F.col("_x") * F.col("_x")))).alias("std_error"),
        (F.min("spend") < F.max("spend")).alias("_differs"),
    ).filter((F.col("weeks") >= MIN_WEEKS) & F.col("_differs")).drop("_differs")
    average = C.ratio("total_spend_usd", "activated_count")
    return lines.select(
        "*", average.alias("avg_cost_per_activated"),
        F.when(F.col("elasticity") > 0, average / F.col("elasticity")).alias("marginal_cost_per_activated"),
    )
