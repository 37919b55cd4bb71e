"""The whole study report in one run, from one state of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans import associations, descriptive, printed
from cohortlab.plans.cohort import Cohort
from cohortlab.sources.releases import publish
from cohortlab.sources.workspace import output_path

# Result tables in the order of the report.
REPORT_TABLES = {
    "nomogram_facet_points": descriptive.nomogram_facet_points,
    "ed_code_frequencies": descriptive.ed_code_frequencies,
    "admission_code_frequencies": descriptive.admission_code_frequencies,
    "ed_event_rate_correlation": associations.ed_event_rate_correlation,
    "admission_event_rate_correlation": associations.admission_event_rate_correlation,
    "ed_event_rate_correlation_absolute": associations.ed_event_rate_correlation_absolute,
    "admission_event_rate_correlation_absolute": associations.admission_event_rate_correlation_absolute,
    "target_vs_achieved_hct": associations.target_vs_achieved_hct,
    "target_hct_trend_band": associations.target_hct_trend_band,
    "antibody_group_crosstab": descriptive.antibody_group_crosstab,
    "report_regression_tables": printed.report_regression_tables,
}
ATTEMPTS = 3


def genotype_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subject lines per genotype group and genotype as typed in the second genotype column."""
    subjects = Cohort.shared(spark, folder).subjects
    return subjects.groupBy("scd_genotype_2cat", "scd_genotype_32").agg(F.count(F.lit(1)).cast("long").alias("n"))


def report_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write all twelve result tables of the report as one set and return their row counts.

    Every table is made from the files that the folder holds at the start.
    Files added later are ignored. If one of them is replaced or removed before
    the set is complete, the report starts again from the new state; after three
    such attempts it is an error. Readers see the earlier set until the new one
    is whole; `sources.releases.published_table` reads it.
    """
    target = output_path(spark, "report_build", folder, root)
    for attempt in range(ATTEMPTS):
        cohort = Cohort(spark, folder)
        try:
            with cohort.held():
                tables = {name: table(spark, folder) for name, table in [*REPORT_TABLES.items(), ("genotype_group_counts", genotype_group_counts)]}
                counts = publish(spark, target, tables, still_valid=cohort.input_unchanged)
        except Exception:
            # reading a file that is gone fails; any other failure is not the input's
            if attempt == ATTEMPTS - 1 or cohort.input_unchanged():
                raise
            continue
        if counts is not None:
            return counts
    raise RuntimeError(f"the tables of {folder} changed during each of {ATTEMPTS} attempts")
