"""DataFrame-to-DataFrame operators: facts, periods, funnel, cohorts, comparison, economics."""
