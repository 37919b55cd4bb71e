"""Correlations and group comparisons of decay rates, events and unit ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.common import distinct_with_null, join_on_keys
from cohortlab.operators.correlation import spearman_matrix, spearman_test
from cohortlab.operators.hypothesis import cell_counts, chi_square_test, kruskal_wallis, rank_sum_test
from cohortlab.operators.ranks import attach_midranks_many
from cohortlab.operators.regression import trend_band
from cohortlab.operators.summaries import summarise_values
from cohortlab.plans.cohort import Cohort
from cohortlab.plans.descriptive import patient_rate_means

SHEET_LABELS = {"ed_count": "ED Coding", "admission_count": "Hospital Admission"}


def _events(cohort: Cohort, sheet: str) -> DataFrame:
    return cohort.ed_events if sheet == "ed" else cohort.admission_events


def code_rate_pairs(cohort: Cohort, sheet: str, rate: str) -> DataFrame:
    """Per-visit counts `n` of each code with the visit's rate.

    Counts are per (patient, date, code) over non-null codes; every visit is
    kept, repeated once per matching code and once with a null count when none
    matches, so event-free visits drop out of the complete pairs.
    """
    counts = (_events(cohort, sheet).where(F.col("value").isNotNull())
              .groupBy(F.col("patient_id").alias("_pid"), F.col("data_of_rce").alias("_day"), "value")
              .agg(F.count(F.lit(1)).alias("n")))
    visits = cohort.visits.select("patient_id", "date_of_rce", rate)
    return visits.join(counts, (visits["patient_id"] == counts["_pid"]) & (visits["date_of_rce"] == counts["_day"]), "left")


def code_rate_correlation(cohort: Cohort, sheet: str, rate: str) -> DataFrame:
    """Spearman test of per-visit counts of each code against the visit's rate."""
    return spearman_test(code_rate_pairs(cohort, sheet, rate), "n", rate)


def ed_event_rate_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency-visit code counts against the HbA-share decay rate."""
    return code_rate_correlation(Cohort.shared(spark, folder), "ed", "delta_hba")


def admission_event_rate_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital-admission code counts against the HbA-share decay rate."""
    return code_rate_correlation(Cohort.shared(spark, folder), "admission", "delta_hba")


def ed_event_rate_correlation_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency-visit code counts against the HbA-amount decay rate."""
    return code_rate_correlation(Cohort.shared(spark, folder), "ed", "delta_hba_gdl")


def admission_event_rate_correlation_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital-admission code counts against the HbA-amount decay rate."""
    return code_rate_correlation(Cohort.shared(spark, folder), "admission", "delta_hba_gdl")


def visit_event_counts(cohort: Cohort, sheet: str, name: str) -> DataFrame:
    """Non-null codes per (patient, date) of a coding sheet, 0 when a line has none."""
    return (_events(cohort, sheet).groupBy(F.col("patient_id").alias("_pid"), F.col("data_of_rce").alias("_day"))
            .agg(F.count("value").alias(name)))


def burden_correlation(cohort: Cohort, rate: str) -> DataFrame:
    """Spearman rho of the rate with emergency and admission counts per visit, zeros included."""
    frame = cohort.visits.select("patient_id", "date_of_rce", rate)
    for sheet, name in (("ed", "ed_count"), ("admission", "admission_count")):
        counts = visit_event_counts(cohort, sheet, name)
        frame = (frame.join(counts, (frame["patient_id"] == counts["_pid"]) & (frame["date_of_rce"] == counts["_day"]),
                            "left").drop("_pid", "_day"))
    kept = frame.dropna(subset=[rate, "ed_count", "admission_count"])
    measures = [rate, "ed_count", "admission_count"]
    ranked = attach_midranks_many(kept, [], measures, [f"_r_{c}" for c in measures])
    agg = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.stddev_samp(f"_r_{rate}").alias("_sy"),
        *[F.stddev_samp(f"_r_{c}").alias(f"_s_{c}") for c in SHEET_LABELS],
        *[F.covar_samp(f"_r_{rate}", f"_r_{c}").alias(f"_c_{c}") for c in SHEET_LABELS])
    rows = []
    for c, label in SHEET_LABELS.items():
        rho = F.try_divide(F.col(f"_c_{c}"), F.col("_sy") * F.col(f"_s_{c}"))
        rows.append(F.struct(F.lit(c).alias("variable"), F.lit(label).alias("label"),
                             F.when(F.col("n_rows") >= 2, rho).alias("rho")))
    return agg.select(F.inline(F.array(*rows)), "n_rows").select("variable", "label", "rho", "n_rows")


def event_burden_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit event counts, zeros included, against the HbA-share decay rate."""
    return burden_correlation(Cohort.shared(spark, folder), "delta_hba")


def event_burden_correlation_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit event counts, zeros included, against the HbA-amount decay rate."""
    return burden_correlation(Cohort.shared(spark, folder), "delta_hba_gdl")


def target_vs_achieved_hct(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman test of goal against achieved haematocrit, and the patients the visits cover."""
    visits = Cohort.shared(spark, folder).visits
    test = spearman_test(visits, "goal_target_post_rce_hct_percent", "post_rce_hct_percent")
    patients = visits.agg(distinct_with_null("patient_id").alias("n_patients"))
    return test.crossJoin(patients)


def target_hct_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted line and 95% band of achieved against goal haematocrit on 80 grid points."""
    visits = Cohort.shared(spark, folder).visits
    return trend_band(visits, "goal_target_post_rce_hct_percent", "post_rce_hct_percent")


SCREEN_MEASURES = ("goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent",
                   "pre_rce_hb_s_percent", "post_rce_hb_s_percent", "mean_age_unit", "gap_days")


def visit_measure_spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman matrix of visit measures after listwise deletion (HbA share)."""
    frame = Cohort.shared(spark, folder).model_frame
    return spearman_matrix(frame, ["delta_hba", "pre_a_percent", "post_a_percent", *SCREEN_MEASURES[:-2],
                                   "mean_age_unit", "gap_days"])


def visit_measure_spearman_matrix_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman matrix of visit measures after listwise deletion (HbA amount)."""
    frame = Cohort.shared(spark, folder).model_frame
    return spearman_matrix(frame, ["delta_hba_gdl", "hba_gdl_pre", "hba_gdl_post", *SCREEN_MEASURES[:-2],
                                   "mean_age_unit", "gap_days"])


def patient_rates_with_subjects(cohort: Cohort, columns: list[str]) -> DataFrame:
    """Per-patient mean rate (patients without any rate absent) joined to their subject lines."""
    y = patient_rate_means(cohort).where(F.col("y").isNotNull())
    subjects = cohort.subjects.select(F.col("patient_1").alias("patient_id"), *columns)
    return join_on_keys(y, subjects, ["patient_id"])


def rate_rank_sum_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Wilcoxon rank-sum test of the per-patient mean decay rate, female against male."""
    rows = patient_rates_with_subjects(Cohort.shared(spark, folder), ["sex_3"])
    return rank_sum_test(rows, "y", "sex_3", "Female", "Male").select("n1", "n2", "statistic_w", "p_value")


def rate_kruskal_by_antibody_group(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis test of the per-patient mean decay rate across antibody groups."""
    rows = patient_rates_with_subjects(Cohort.shared(spark, folder), ["rbc_antibodies_new"])
    return kruskal_wallis(rows, "y", "rbc_antibodies_new")


def antibody_genotype_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square of antibody group against genotype group over subject lines."""
    cells = cell_counts(Cohort.shared(spark, folder).subjects, "rbc_antibodies_new", "scd_genotype_2cat")
    return chi_square_test(cells)


SUMMARY_COLUMNS = ("n", "missing", "mean", "sd", "median", "min", "max", "p25", "p75")


def unit_age_by_antibody(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient mean unit age (null if any unit age is missing) by antibody group, with a rank-sum test."""
    cohort = Cohort.shared(spark, folder)
    age = F.col("age_of_unit")
    per_patient = cohort.visit_units.groupBy("patient_id").agg(
        F.when(F.count(age) == F.count(F.lit(1)), F.avg(age)).alias("mean_age_unit"))
    subjects = cohort.subjects.select(F.col("patient_1").alias("patient_id"), "rbc_antibodies")
    rows = join_on_keys(per_patient, subjects, ["patient_id"])
    summary = summarise_values(rows, ["rbc_antibodies"], "mean_age_unit")
    test = rank_sum_test(rows, "mean_age_unit", "rbc_antibodies", "No", "Yes").select("p_value")
    return summary.crossJoin(test).select("rbc_antibodies", *SUMMARY_COLUMNS, "p_value")


def event_totals_by_antibody(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient totals of coded events on visit days, by antibody group, with rank-sum tests."""
    cohort = Cohort.shared(spark, folder)
    visits = cohort.visits.select("patient_id", "date_of_rce")
    parts = []
    for sheet, variable in (("ed", "ed_total"), ("admission", "admission_total")):
        counts = visit_event_counts(cohort, sheet, "_count")
        joined = visits.join(counts, (visits["patient_id"] == counts["_pid"]) & (visits["date_of_rce"] == counts["_day"]))
        totals = joined.groupBy("patient_id").agg(
            F.when(F.count("_count") == F.count(F.lit(1)), F.sum("_count")).alias("total"))
        parts.append(totals.select(F.lit(variable).alias("variable"), "patient_id", "total"))
    long = parts[0].unionByName(parts[1])
    subjects = cohort.subjects.select(F.col("patient_1").alias("patient_id"), "rbc_antibodies")
    rows = join_on_keys(long, subjects, ["patient_id"])
    summary = summarise_values(rows, ["variable", "rbc_antibodies"], "total")
    tests = rank_sum_test(rows, "total", "rbc_antibodies", "No", "Yes", by=["variable"]).select("variable", "p_value")
    return (join_on_keys(summary, tests, ["variable"], how="left")
            .select("variable", "rbc_antibodies", *SUMMARY_COLUMNS, "p_value"))
