"""How likely new experts are to activate, judged a week after signup by what earlier ones went on to do."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.functions import columns as C
from acqlens.functions import vocabulary as V
from acqlens.operators import cohorts, sequence
from acqlens.operators import facts as X
from acqlens.sources.storage import materialize

#: Days after signup at which an expert is judged.
JUDGED_AFTER_DAYS = 7
#: Signup dates learned from: all of these experts' activation windows end before the scored ones sign up.
LEARNED = (dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1))
SCORED = (dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1))

TRAITS = ("progress", "pause", "source", "country", "industry")
#: Traits are hashed to this many model inputs, however many values free text has.
MODEL_INPUTS = 4096
PENALTY = 1e-4


def _within(span: tuple[dt.datetime, dt.datetime]) -> Column:
    low, high = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in span)
    return (F.col("signup_date") >= low) & (F.col("signup_date") < high)


def week_old_experts(experts: DataFrame, events: DataFrame) -> DataFrame:
    """Experts without an engagement a week after signup: their traits by then and whether they activated in time.

    ``progress`` tells which milestones were reached by then and ``pause`` the
    stage and how many days before the last of them was.  Only ``in_window``
    depends on later events.
    """
    judged_at = F.col("signup_date") + F.expr(f"INTERVAL {JUDGED_AFTER_DAYS} DAYS")
    timed = X.distinct_experts(experts).join(sequence.stage_times(events), "expert_id", "left")
    known = {k: F.when(F.col(f"_at{k}") < judged_at, F.col(f"_at{k}")) for k, _, _ in V.STAGES[1:-1]}
    rejected = F.col("_rejected_at") < judged_at
    progress = F.concat(*[C.flag(t.isNotNull()).cast("string") for t in known.values()], C.flag(rejected).cast("string"))
    paused = F.floor(C.elapsed_days(F.greatest("signup_date", *known.values()), judged_at)).cast("string")
    traits = {
        "progress": progress, "pause": F.concat_ws(" ", progress, paused), "source": F.lower(F.trim("signup_source")),
        "country": F.lower(F.trim("country")), "industry": F.lower(F.trim("industry")),
    }
    still_open = timed.filter(F.col("_at6").isNull() | (F.col("_at6") >= judged_at)).select(
        "expert_id", "signup_date", F.col("_at6").alias("activated_at"), C.flag(F.col("_rejected")).alias("was_rejected"),
        *[c.alias(name) for name, c in traits.items()],
    )
    return cohorts.cohort_rows(None, None, facts=still_open, dims=("signup_date", *TRAITS))


def activation_propensity(
    experts: DataFrame,
    events: DataFrame,
    learned: tuple[dt.datetime, dt.datetime] = LEARNED,
    scored: tuple[dt.datetime, dt.datetime] = SCORED,
) -> DataFrame:
    """Chance of activating within the window for each expert of ``scored``, learned from those of ``learned``.

    A logistic regression is fitted on counts per combination of traits, so
    its passes read far fewer rows than there are experts.  One activated and
    one other expert without traits are added, each with half a weight: the
    model then exists, and is undecided, even if there is nobody to learn from.
    """
    rows = week_old_experts(experts, events)
    counts = rows.filter(_within(learned)).groupBy(*TRAITS, F.col("in_window").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    undecided = rows.sparkSession.range(2).select(*[F.lit(None).cast("string").alias(t) for t in TRAITS], F.col("id").cast("int").alias("label"), F.lit(0.5).alias("weight"))
    hasher = FeatureHasher(inputCols=list(TRAITS), outputCol="features", numFeatures=MODEL_INPUTS)
    examples = hasher.transform(materialize(counts.unionByName(undecided)))
    model = LogisticRegression(weightCol="weight", regParam=PENALTY, maxIter=50).fit(examples)
    found = model.transform(hasher.transform(rows.filter(_within(scored))))
    return found.select(
        "expert_id", vector_to_array("probability")[1].alias("propensity"), F.col("in_window").cast("int").alias("activated_60d")
    )
