"""Chart data whose size depends on the chart, not on the number of visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.common import join_on_keys
from cohortlab.plans.associations import code_rate_pairs
from cohortlab.plans.cohort import Cohort


def binned_points(points: DataFrame, cells: int = 50) -> DataFrame:
    """Count points (chart, facet, x, y) in a grid of `cells` by `cells` over each chart, with the chart's trend line.

    All facets of a chart share its axes. Points without x or y are left out; a
    null facet is one like any other. `trend` is the least-squares line over all
    points of the chart at the middle of the cell, null if x does not vary.
    """
    points = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    axes = points.groupBy("chart").agg(
        *[f(c).alias(f"{c}_{name}") for c in ("x", "y") for name, f in (("low", F.min), ("high", F.max))],
        F.regr_slope("y", "x").alias("slope"), F.avg("x").alias("x_mean"), F.avg("y").alias("y_mean"))

    def cell(axis: str) -> Column:
        part = F.try_divide(cells * (F.col(axis) - F.col(f"{axis}_low")), F.col(f"{axis}_high") - F.col(f"{axis}_low"))
        return F.when(part.isNull(), 0).otherwise(F.least(F.floor(part + 1e-9), F.lit(cells - 1))).cast("long").alias(f"{axis}_cell")

    def middle(axis: str) -> Column:
        return F.col(f"{axis}_low") + (F.col(f"{axis}_cell") + 0.5) * (F.col(f"{axis}_high") - F.col(f"{axis}_low")) / cells

    counts = join_on_keys(points, axes, ["chart"]).groupBy("chart", "facet", cell("x"), cell("y")).agg(F.count(F.lit(1)).alias("n"))
    placed = join_on_keys(counts, axes, ["chart"]).withColumns({"x_mid": middle("x"), "y_mid": middle("y")})
    trend = F.when(F.col("x_high") > F.col("x_low"), F.col("y_mean") + F.col("slope") * (F.col("x_mid") - F.col("x_mean")))
    return placed.select("chart", "facet", "x_cell", "y_cell", "x_mid", "y_mid", "n", trend.alias("trend"))


def report_scatter_plots(spark: SparkSession, folder: str) -> DataFrame:
    """The report's six scatter plots: HbA and haematocrit of visits, and event counts against decay rates."""
    cohort = Cohort.shared(spark, folder)

    def chart(name: str, df: DataFrame, x: str, y: str, facet: Column | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("chart"), (F.lit(None) if facet is None else facet).cast("string").alias("facet"),
                         F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))

    charts = [chart("nomogram", cohort.visits, "pre_a_percent", "post_a_percent", F.col("dhtr_likelihood_nomogram_results")),
              chart("target hct", cohort.visits, "goal_target_post_rce_hct_percent", "post_rce_hct_percent"),
              *(chart(f"{sheet} {series}", code_rate_pairs(cohort, sheet, rate), "n", rate)
                for series, rate in (("percent", "delta_hba"), ("absolute", "delta_hba_gdl")) for sheet in ("ed", "admission"))]
    binned = binned_points(reduce(DataFrame.unionByName, charts))
    # the nomogram's facets have no common trend
    return binned.withColumn("trend", F.when(F.col("chart") != "nomogram", F.col("trend")))
