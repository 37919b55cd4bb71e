"""Regression and mixed-model reports of the decay rate."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.common import join_on_keys
from cohortlab.operators.mixed import ModelSpec, discover_levels, fit_random_intercept, _ordered_levels
from cohortlab.operators.regression import univariable_ols
from cohortlab.plans.cohort import Cohort
from cohortlab.plans.descriptive import patient_rate_means
from cohortlab.plans.groups import TERTILE_LABELS, rate_tertiles
from cohortlab.plans.preparation import column_dictionary
from cohortlab.sources.workspace import cut_lineage, output_path, write_table

# Covariates of the adjusted rate model, in formula order; text covariates map to their baseline.
ADJUSTED_TERMS = ("rbc_antibodies_new", "age_years_2", "height_cm_5", "weight_kg_6", "sex_3", "scd_genotype_2cat",
                  "goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent",
                  "dhtr_likelihood_nomogram_results", "mean_age_unit", "received_a_c_trait_unit")
SUBJECT_TERMS = ("rbc_antibodies_new", "age_years_2", "height_cm_5", "weight_kg_6", "sex_3", "scd_genotype_2cat")
ADJUSTED_BASELINES = {
    "rbc_antibodies_new": "Group 1",
    "sex_3": "Female",
    "scd_genotype_2cat": "Group 1 - SS/SBO thal",
    "dhtr_likelihood_nomogram_results": "Low",
    "received_a_c_trait_unit": "No",
}
# Visit covariates screened one at a time; text covariates map to their baseline (None: first level).
SCREEN_BASELINES = {
    "pre_rce_type_screen_new_rbc_alloantibodies": None,
    "dhtr_likelihood_nomogram_results": "Low",
    "class_age_unit": "minor 12 days",
    "received_a_c_trait_unit": "No",
}
SCREEN_SHARE_TERMS = ("pre_a_percent", "post_a_percent")
SCREEN_AMOUNT_TERMS = ("hba_gdl_pre", "hba_gdl_post")
SCREEN_COMMON_TERMS = ("goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent",
                       "pre_rce_hb_s_percent", "post_rce_hb_s_percent",
                       "pre_rce_type_screen_new_rbc_alloantibodies", "dhtr_likelihood_nomogram_results",
                       "mean_age_unit", "class_age_unit", "received_a_c_trait_unit", "gap_days")
# Outcomes compared between tertile groups, one model each.
TERTILE_OUTCOMES = ("pre_a_percent", "post_a_percent", "goal_target_post_rce_hct_percent",
                    "goal_target_post_rce_hb_s_percent", "pre_rce_hb_s_percent", "post_rce_hb_s_percent",
                    "mean_age_unit", "gap_days")
# Visit measures compared between patients with and without antibodies.
ANTIBODY_OUTCOMES = ("goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent", "pre_rce_hb_g_d_l",
                     "pre_rce_hb_s_percent", "pre_a_percent", "post_rce_hb_g_d_l", "post_rce_hb_s_percent",
                     "post_a_percent", "gap_days")
# The joint model of screened covariates: the largest p-value that keeps one, and those kept in any case.
SCREEN_LIMIT = 0.2
SCREEN_FORCED = ("rbc_antibodies_new",)
SCREENED_VISIT_TERMS = ("goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent", "pre_rce_hb_s_percent",
                        "post_rce_hb_s_percent", "dhtr_likelihood_nomogram_results", "mean_age_unit", "received_a_c_trait_unit")
COEFFICIENT_COLUMNS = ("term", "level", "estimate", "std_error", "df", "p_value", "ci_low", "ci_high")


def adjusted_spec(cohort: Cohort, rate: str) -> ModelSpec:
    numeric = [t for t in ADJUSTED_TERMS if t not in ADJUSTED_BASELINES]
    return ModelSpec(f"adjusted_{rate}", cohort.model_frame, rate, "patient_id", numeric, dict(ADJUSTED_BASELINES),
                     order=list(ADJUSTED_TERMS), together=True)


def adjusted_rate_model(spark: SparkSession, folder: str, rate: str, name: str,
                        root: str | None = None) -> DataFrame:
    """Fit the adjusted random-intercept model; write its frame and coefficients, warn on a singular fit."""
    cohort = Cohort.shared(spark, folder)
    spec = adjusted_spec(cohort, rate)
    frame = write_table(spec.complete(), output_path(spark, f"{name}_frame", folder, root))
    spec.frame = frame
    fit = write_table(fit_random_intercept(spark, [spec]), output_path(spark, f"{name}_fit", folder, root))
    singular = fit.where(F.col("singular")).limit(1).count() > 0
    if singular:
        warnings.warn(f"{name}: the fit has zero patient variance (singular fit)", stacklevel=2)
    return fit.orderBy("term_index").select(*COEFFICIENT_COLUMNS)


def adjusted_rate_model_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Random-intercept model of the HbA-share decay rate on eleven covariates."""
    return adjusted_rate_model(spark, folder, "delta_hba", "adjusted_rate_model_percent")


def adjusted_rate_model_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Random-intercept model of the HbA-amount decay rate on eleven covariates."""
    return adjusted_rate_model(spark, folder, "delta_hba_gdl", "adjusted_rate_model_absolute")


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of the model's text covariates in model order, baseline first, with row counts."""
    cohort = Cohort.shared(spark, folder)
    spec = adjusted_spec(cohort, "delta_hba")
    levels = discover_levels(spec)
    rows = []
    for cov, base in ADJUSTED_BASELINES.items():
        found = levels.get(cov, [])
        if not found:
            raise ValueError(f"{cov} has no level after dropping incomplete rows")
        ordered = _ordered_levels(found, base, cov)
        counts = dict(found)
        rows += [(cov, lv, i, counts[lv]) for i, lv in enumerate(ordered)]
    return spark.createDataFrame(rows, "covariate string, level string, level_index long, n long")


def screen_frame(cohort: Cohort) -> DataFrame:
    return cohort.model_frame


def mixed_screen(cohort: Cohort, rate: str, share_terms: tuple[str, ...],
                 common_terms: tuple[str, ...] = SCREEN_COMMON_TERMS) -> DataFrame:
    """One model per covariate; a covariate without a complete row has one row with n = 0 and null numbers."""
    frame, all_terms = screen_frame(cohort), (*share_terms, *common_terms)
    rated = F.col(rate).isNotNull() & F.col("patient_id").isNotNull()
    complete = frame.agg(*[F.count_if(rated & F.col(t).isNotNull()).alias(t) for t in all_terms]).first()
    specs = []
    for term in (t for t in all_terms if complete[t]):
        if term in SCREEN_BASELINES:
            specs.append(ModelSpec(term, frame, rate, "patient_id", [], {term: SCREEN_BASELINES[term]}, together=True))
        else:
            specs.append(ModelSpec(term, frame, rate, "patient_id", [term], {}, together=True))
    columns = ("model", "term_index", "term", "level", "n", "estimate", "std_error", "df", "p_value")
    empty = [(t, 1, t, None, 0, None, None, None, None) for t in all_terms if not complete[t]]
    fit = cohort.spark.createDataFrame(empty, "model string, term_index long, term string, level string, n long,"
                                              " estimate double, std_error double, df double, p_value double")
    if specs:
        fitted = fit_random_intercept(cohort.spark, specs).where(F.col("term") != "(Intercept)").select(*columns)
        fit = fitted.unionByName(fit) if empty else fitted
    order = F.array_position(F.array(*[F.lit(t) for t in all_terms]), F.col("model"))
    return (fit.withColumn("_o", order).orderBy("_o", "term_index")
               .select(F.col("term").alias("covariate"), "level", "n", "estimate", "std_error", "df", "p_value"))


def mixed_model_screen(spark: SparkSession, folder: str) -> DataFrame:
    """One random-intercept model of the HbA-share decay rate per visit covariate."""
    return mixed_screen(Cohort.shared(spark, folder), "delta_hba", SCREEN_SHARE_TERMS)


def mixed_model_screen_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """One random-intercept model of the HbA-amount decay rate per visit covariate."""
    return mixed_screen(Cohort.shared(spark, folder), "delta_hba_gdl", SCREEN_AMOUNT_TERMS)


def visit_rate_univariable_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Visit-level least squares of the decay rate on each visit covariate alone."""
    frame = screen_frame(Cohort.shared(spark, folder))
    terms = (*SCREEN_SHARE_TERMS, *SCREEN_COMMON_TERMS)
    numeric = [t for t in terms if t not in SCREEN_BASELINES]
    out = univariable_ols(frame, "delta_hba", numeric, SCREEN_BASELINES, order=list(terms))
    return out.select("covariate", "level", "n", "estimate", "ci_low", "ci_high", "p_value")


def nomogram_marginal_means(spark: SparkSession, folder: str) -> DataFrame:
    """Model-based mean decay rate per nomogram level (random intercept per patient)."""
    cohort = Cohort.shared(spark, folder)
    spec = ModelSpec("nomogram", cohort.visits, "delta_hba", "patient_id", [],
                     {"dhtr_likelihood_nomogram_results": "Low"}, together=True)
    fit = fit_random_intercept(spark, [spec]).where(F.col("term") != "(Intercept)")
    return fit.orderBy("term_index").select("level", F.col("n_level").alias("n"), "emmean",
                                            F.col("emmean_std_error").alias("std_error"),
                                            F.col("emmean_df").alias("df"))


def tertile_mixed(cohort: Cohort, rate: str) -> DataFrame:
    groups = rate_tertiles(cohort, rate).select("patient_id", "tertile_group")
    frame = cut_lineage(cohort.join_patients(screen_frame(cohort).select("patient_id", *TERTILE_OUTCOMES), groups))
    specs = [ModelSpec(o, frame, o, "patient_id", [], {"tertile_group": TERTILE_LABELS[0]}, together=True) for o in TERTILE_OUTCOMES]
    fit = fit_random_intercept(cohort.spark, specs).where(F.col("term") == "tertile_group")
    order = F.array_position(F.array(*[F.lit(o) for o in TERTILE_OUTCOMES]), F.col("model"))
    return (fit.withColumn("_o", order).orderBy("_o", "term_index")
               .select(F.col("model").alias("outcome"), F.col("level").alias("tertile_group"), "emmean",
                       F.col("emmean_std_error").alias("std_error"), "p_value"))


def tertile_mixed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Visit measures compared between HbA-share decay-rate tertile groups, one model per outcome."""
    return tertile_mixed(Cohort.shared(spark, folder), "delta_hba")


def tertile_mixed_comparison_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Visit measures compared between HbA-amount decay-rate tertile groups, one model per outcome."""
    return tertile_mixed(Cohort.shared(spark, folder), "delta_hba_gdl")


def two_group_models(cohort: Cohort, frame: DataFrame, outcomes: tuple[str, ...], group: str, labels: tuple[str, str]) -> DataFrame:
    """Model-based mean of each outcome in two groups of patients, with the test of their difference.

    Columns: outcome, the group, label (the sheet's own header), n, emmean,
    std_error and p_value. An outcome that only one group has gives that
    group's row with its n and null numbers, as there is nothing to compare.
    """
    frame = cut_lineage(frame.where(F.col(group).isin(*labels) & F.col("patient_id").isNotNull()).select("patient_id", group, *outcomes))
    sizes = {r[group]: r for r in frame.groupBy(group).agg(*[F.count(o).alias(o) for o in outcomes]).collect()}
    counts = {o: {g: sizes[g][o] for g in labels if g in sizes and sizes[g][o]} for o in outcomes}
    columns = f"outcome string, {group} string, n long, emmean double, std_error double, p_value double"
    alone = [(o, g, n, None, None, None) for o, found in counts.items() if len(found) == 1 for g, n in found.items()]
    out = cohort.spark.createDataFrame(alone, columns)
    specs = [ModelSpec(o, frame, o, "patient_id", [], {group: labels[0]}, together=True) for o in outcomes if len(counts[o]) == 2]
    if specs:
        fit = fit_random_intercept(cohort.spark, specs).where(F.col("term") == group)
        p_value = F.max("p_value").over(Window.partitionBy("model"))
        out = out.unionByName(fit.select(F.col("model").alias("outcome"), F.col("level").alias(group), F.col("n_level").alias("n"),
                                         "emmean", F.col("emmean_std_error").alias("std_error"), p_value.alias("p_value")))
    headers = (column_dictionary(cohort.read("header_labels")).where("sheet = 'rce_master'")
               .select(F.col("code_name").alias("outcome"), "raw_header"))
    label = F.when(F.col("outcome") == "gap_days", "difference between procedure times").otherwise(F.col("raw_header"))
    return join_on_keys(out, headers, ["outcome"], how="left").select(
        "outcome", group, label.alias("label"), "n", "emmean", "std_error", "p_value")


def tertile_extremes_mixed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Visit measures of the lowest against the highest decay-rate group only, one model per measure."""
    cohort = Cohort.shared(spark, folder)
    groups = rate_tertiles(cohort, "delta_hba").select("patient_id", "tertile_group")
    frame = cohort.join_patients(screen_frame(cohort).select("patient_id", *TERTILE_OUTCOMES), groups)
    return two_group_models(cohort, frame, TERTILE_OUTCOMES, "tertile_group", (TERTILE_LABELS[0], TERTILE_LABELS[2]))


def visit_measures_by_antibody(spark: SparkSession, folder: str) -> DataFrame:
    """Visit measures of patients with against those without red-cell antibodies, one model per measure."""
    cohort = Cohort.shared(spark, folder)
    subjects = cohort.subjects.select(F.col("patient_1").alias("patient_id"), "rbc_antibodies")
    frame = cohort.join_patients(cohort.visits.select("patient_id", *ANTIBODY_OUTCOMES), subjects)
    return two_group_models(cohort, frame, ANTIBODY_OUTCOMES, "rbc_antibodies", ("No", "Yes")).withColumnRenamed("outcome", "measure")


# Subject covariates of the per-patient regressions and their baselines (None: first level).
SUBJECT_REGRESSION_BASELINES = {
    "rbc_antibodies_new": "Group 1",
    "scd_genotype_2cat": "Group 1 - SS/SBO thal",
    "blood_group": None,
    "spleen_history": "No",
}


def subject_rate_regression(cohort: Cohort, rate: str) -> DataFrame:
    y = patient_rate_means(cohort, rate)
    lines = cohort.subjects_with_categories.select(
        F.col("patient_1").alias("patient_id"), *SUBJECT_REGRESSION_BASELINES)
    rows = join_on_keys(y, lines, ["patient_id"])
    out = univariable_ols(rows, "y", [], SUBJECT_REGRESSION_BASELINES)
    return out.select("covariate", "level", "n", "estimate", "ci_low", "ci_high", "p_value")


def subject_rate_regression_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient mean HbA-share decay rate regressed on each subject trait alone."""
    return subject_rate_regression(Cohort.shared(spark, folder), "delta_hba")


def subject_rate_regression_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient mean HbA-amount decay rate regressed on each subject trait alone."""
    return subject_rate_regression(Cohort.shared(spark, folder), "delta_hba_gdl")


def covariate_screen(cohort: Cohort, rate: str) -> DataFrame:
    """Smallest p-value of each candidate alone: subject traits per patient, visit measures per visit."""
    traits = [t for t in SUBJECT_TERMS if t not in SCREEN_FORCED]
    lines = cohort.subjects.select(F.col("patient_1").alias("patient_id"), *traits)
    rows = join_on_keys(patient_rate_means(cohort, rate), lines, ["patient_id"])
    by_patient = univariable_ols(rows, "y", [t for t in traits if t not in ADJUSTED_BASELINES],
                                 {t: ADJUSTED_BASELINES[t] for t in traits if t in ADJUSTED_BASELINES}, order=traits)
    by_visit = mixed_screen(cohort, rate, (), SCREENED_VISIT_TERMS)
    tests = by_patient.select("covariate", "p_value").unionByName(by_visit.select("covariate", "p_value"))
    return tests.groupBy("covariate").agg(F.min(F.when(~F.isnan("p_value"), F.col("p_value"))).alias("screen_p"))


def screened_joint_rate_model(spark: SparkSession, folder: str, limit: float = SCREEN_LIMIT, root: str | None = None) -> DataFrame:
    """Screen covariates of the decay rate one by one, then fit those with p up to `limit` in one model.

    Antibody groups are always kept. HbA values before and after the exchange
    are no candidates, as the rate is made from them. The screening result of
    every candidate is written beside the prepared tables.
    """
    cohort, name = Cohort.shared(spark, folder), "screened_joint_rate_model"
    screen = write_table(covariate_screen(cohort, "delta_hba"), output_path(spark, f"{name}_screen", folder, root))
    p_values = {r["covariate"]: r["screen_p"] for r in screen.collect()}
    candidates = [*SUBJECT_TERMS, *SCREENED_VISIT_TERMS]
    kept = [t for t in candidates if t in SCREEN_FORCED or p_values.get(t) is not None and p_values[t] <= limit]
    spec = ModelSpec(name, screen_frame(cohort), "delta_hba", "patient_id", [t for t in kept if t not in ADJUSTED_BASELINES],
                     {t: ADJUSTED_BASELINES[t] for t in kept if t in ADJUSTED_BASELINES}, order=kept, together=True)
    fit = fit_random_intercept(spark, [spec]).select("term_index", "term", "level", F.lit(True).alias("kept"),
                                                     "estimate", "std_error", "df", "p_value")
    dropped = spark.createDataFrame(
        [(len(candidates) * 1000 + i, t, None, False, None, None, None, None) for i, t in enumerate(candidates) if t not in kept], fit.schema)
    rows = join_on_keys(fit.unionByName(dropped), screen.withColumnRenamed("covariate", "term"), ["term"], how="left")
    return rows.orderBy("term_index").select("term", "level", "kept", "screen_p", "estimate", "std_error", "df", "p_value")
