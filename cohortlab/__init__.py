"""cohortlab: longitudinal cohort analytics on Spark.

Subjects are measured again and again at irregular visits.  The package
turns raw sheet exports into visit series, derives between-visit rates of
change, and produces summary tables, hypothesis tests, rank correlations,
linear regressions and random-intercept mixed models.  Every pass over the
rows runs as a Spark job; only small aggregated tables (cell counts,
moment matrices, level lists) reach the final numerical step.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
