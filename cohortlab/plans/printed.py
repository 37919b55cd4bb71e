"""Regression tables of the study report as printed: rounded numbers as text, line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.plans import models
from cohortlab.sources.workspace import cut_lineage

BASELINE_MARK = "—"


def _fixed(c: Column, digits: int) -> Column:
    """`c` with that many decimals, halves to even, and zero without a sign."""
    rounded = F.bround(c, digits)
    return F.format_string(f"%.{digits}f", F.when(rounded == 0, F.lit(0.0)).otherwise(rounded))


def printed_number(c: str) -> Column:
    """An estimate as text: two decimals below 1, one below 10, none from there on; null stays null."""
    value, size = F.col(c), F.abs(c)
    return F.when(size < 0.995, _fixed(value, 2)).when(size < 9.95, _fixed(value, 1)).when(value.isNotNull() & ~F.isnan(value), _fixed(value, 0))


def printed_p_value(c: str) -> Column:
    """A p-value as text: more decimals for smaller ones, and only a bound at both ends; null stays null."""
    p = F.col(c)
    return (F.when(F.isnan(p), None).when(p > 0.9, ">0.9").when(p < 0.001, "<0.001")
            .when(F.bround(p, 1) >= 0.2, _fixed(p, 1)).when(F.bround(p, 2) >= 0.1, _fixed(p, 2)).when(p.isNotNull(), _fixed(p, 3)))


def printed_lines(coefficients: DataFrame) -> DataFrame:
    """Numbered lines of regression tables from their coefficients.

    `coefficients` has series, table_name, covariate, level, n, estimate,
    ci_low, ci_high and p_value. A text covariate gets a heading line, then its
    baseline, then its other levels in binary order; a number has one line.
    """
    table = ["series", "table_name"]
    is_base = F.col("level") == F.element_at(F.create_map(*[F.lit(x) for pair in models.ADJUSTED_BASELINES.items() for x in pair]),
                                             F.col("covariate"))
    interval = F.concat(printed_number("ci_low"), F.lit(", "), printed_number("ci_high"))
    none = F.lit(None).cast("string")
    cells = coefficients.select(
        *table, "covariate", F.when(is_base, 1).otherwise(2).alias("place"), F.coalesce("level", "covariate").alias("label"),
        F.lit(None).cast("long").alias("n"), F.when(is_base, BASELINE_MARK).otherwise(printed_number("estimate")).alias("beta"),
        F.when(is_base, BASELINE_MARK).otherwise(interval).alias("ci"), F.when(~F.coalesce(is_base, F.lit(False)), printed_p_value("p_value")).alias("p_value"))
    headings = coefficients.where("level IS NOT NULL").groupBy(*table, "covariate").agg(F.max("n").alias("n")).select(
        *table, "covariate", F.lit(0).alias("place"), F.col("covariate").alias("label"), "n",
        none.alias("beta"), none.alias("ci"), none.alias("p_value"))
    order = F.array_position(F.array(*[F.lit(t) for t in models.ADJUSTED_TERMS]), F.col("covariate"))
    line = F.row_number().over(Window.partitionBy(*table).orderBy(order, "place", "label"))
    return headings.unionByName(cells).select(*table, line.cast("long").alias("line"), "label", "n", "beta", "ci", "p_value")


def report_regression_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The antibody, genotype and adjusted regression tables of both decay rates, as printed in the report."""
    numbers = ("level", "n", "estimate", "ci_low", "ci_high", "p_value")
    parts = []
    for series, by_patient, adjusted in (
            ("percent", models.subject_rate_regression_percent, models.adjusted_rate_model_percent),
            ("absolute", models.subject_rate_regression_absolute, models.adjusted_rate_model_absolute)):
        name = F.when(F.col("covariate") == "rbc_antibodies_new", "antibody").when(F.col("covariate") == "scd_genotype_2cat", "genotype")
        parts.append(by_patient(spark, folder).select(F.lit(series).alias("series"), name.alias("table_name"), "covariate", *numbers)
                     .where("table_name IS NOT NULL"))
        parts.append(adjusted(spark, folder).where("term <> '(Intercept)'").withColumn("n", F.lit(None).cast("long"))
                     .select(F.lit(series).alias("series"), F.lit("adjusted").alias("table_name"), F.col("term").alias("covariate"), *numbers))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # headings and lines both read the coefficients, so the models' inputs are summed once
    return printed_lines(cut_lineage(rows))
