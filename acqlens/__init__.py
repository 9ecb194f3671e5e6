"""acqlens: acquisition-funnel and marketing-efficiency analytics on Spark.

The library turns four tables of an expert marketplace (signups, lifecycle
events, payouts and daily advertising spend) into funnel, cohort,
period-comparison, unit-economics and campaign reports.  Every operator is a
function from DataFrames to a DataFrame built on Spark's own functions, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
