"""Steps of long jobs, written to the shared folder one after another."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from acqlens.sources import storage


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Executors keep the shuffle files of earlier steps until Python and the JVM
    that drive the job collect their garbage, by default every half hour.  Both
    are asked to do so before each step, so that files of steps already written
    don't pile up.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.java.lang.System.gc()
    return storage.materialize(df)
