"""Patient groups by decay rate: tertiles, ordering, box plots, heat maps and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.common import join_on_keys
from cohortlab.operators.hypothesis import (cell_counts, chi_square_test, fisher_exact, fisher_monte_carlo,
                                            kruskal_wallis, rank_sum_test)
from cohortlab.operators.ranks import exact_quantiles, value_positions
from cohortlab.operators.summaries import categorical_summary, continuous_summary
from cohortlab.plans.cohort import Cohort
from cohortlab.sources.workspace import cut_lineage

TERTILE_LABELS = ("Group 1", "Group 2", "Group 3")
# Expected cell counts below this switch a categorical comparison to the exact test.
MIN_EXPECTED = 5.0
MONTE_CARLO_REPLICATES = 2000
MONTE_CARLO_SEED = 2024


def patient_medians(cohort: Cohort, rate: str) -> DataFrame:
    """Per patient: the median of its non-null rates; patients without any are absent."""
    return cohort.derived(("medians", rate), lambda: cut_lineage(
        exact_quantiles(cohort.visits, ["patient_id"], rate, {"median": 0.5})
        .select("patient_id", F.col("median").alias(f"median_{rate}"))))


def rate_tertiles(cohort: Cohort, rate: str = "delta_hba") -> DataFrame:
    """Patients split by the type-7 tertiles of their median rate; a median equal to a cut goes up."""
    return cohort.derived(("tertiles", rate), lambda: _rate_tertiles(cohort, rate))


def _rate_tertiles(cohort: Cohort, rate: str) -> DataFrame:
    medians = patient_medians(cohort, rate)
    col = f"median_{rate}"
    cuts = exact_quantiles(medians, [], col, {"cut_low": 1.0 / 3.0, "cut_high": 2.0 / 3.0}).drop("n")
    joined = medians.crossJoin(F.broadcast(cuts))
    m = F.col(col)
    group = (F.when(m < F.col("cut_low"), F.lit(TERTILE_LABELS[0]))
              .when(m < F.col("cut_high"), F.lit(TERTILE_LABELS[1]))
              .otherwise(F.lit(TERTILE_LABELS[2])))
    return cut_lineage(joined.select("patient_id", col, "cut_low", "cut_high", group.alias("tertile_group")))


def subject_rate_tertiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tertile groups of the patients' median decay rate (HbA share)."""
    return rate_tertiles(Cohort.shared(spark, folder), "delta_hba")


def subject_rate_tertiles_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Tertile groups of the patients' median decay rate (HbA amount)."""
    return rate_tertiles(Cohort.shared(spark, folder), "delta_hba_gdl")


def rank_subjects_by_median(spark: SparkSession, folder: str) -> DataFrame:
    """Patients ordered by median decay rate, ties broken by id: unique positions 1..n."""
    medians = patient_medians(Cohort.shared(spark, folder), "delta_hba")
    by_median = value_positions(medians, [], "median_delta_hba").select(
        F.col("_v").alias("median_delta_hba"), F.col("_before").alias("_b1"))
    within = value_positions(medians, ["median_delta_hba"], "patient_id").select(
        "median_delta_hba", F.col("_v").alias("patient_id"), F.col("_before").alias("_b2"))
    joined = join_on_keys(join_on_keys(medians, by_median, ["median_delta_hba"]), within,
                          ["median_delta_hba", "patient_id"])
    return joined.select("patient_id", "median_delta_hba",
                         (F.col("_b1") + F.col("_b2") + 1).cast("long").alias("position"))


def boxplot_stats(cohort: Cohort, rate: str) -> DataFrame:
    """Per patient: n, type-7 quartiles, whiskers within 1.5 IQR and the number of outliers."""
    visits = cohort.visits.where(F.col(rate).isNotNull()).select("patient_id", rate)
    q = exact_quantiles(visits, ["patient_id"], rate, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    limits = q.select("patient_id", "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    joined = cohort.join_patients(visits, limits)
    v = F.col(rate)
    stats = joined.groupBy("patient_id").agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).cast("long").alias("n_outliers"))
    return stats.select("patient_id", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def subject_rate_boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of each patient's decay rates (HbA share)."""
    return boxplot_stats(Cohort.shared(spark, folder), "delta_hba")


def subject_rate_boxplot_stats_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of each patient's decay rates (HbA amount)."""
    return boxplot_stats(Cohort.shared(spark, folder), "delta_hba_gdl")


def nomogram_heatmap(cohort: Cohort, rate: str) -> DataFrame:
    """(tertile_group, patient_id, level, level_index, n): visits per patient and nomogram level."""
    level = F.col("dhtr_likelihood_nomogram_results")
    visits = cohort.visits.where(level.isNotNull()).select("patient_id", level.alias("level"))
    groups = rate_tertiles(cohort, rate).select("patient_id", "tertile_group")
    cells = (cohort.join_patients(visits, groups)
             .groupBy("tertile_group", "patient_id", "level").agg(F.count(F.lit(1)).cast("long").alias("n")))
    others = cells.where(F.col("level") != "Low").select("level").distinct()
    index = others.agg(F.array_sort(F.collect_list("level")).alias("_levels"))
    with_index = cells.crossJoin(F.broadcast(index))
    idx = F.when(F.col("level") == "Low", F.lit(1)).otherwise(F.array_position("_levels", F.col("level")) + 1)
    return with_index.select("tertile_group", "patient_id", "level", idx.cast("long").alias("level_index"), "n")


def nomogram_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Patient by nomogram-level visit counts within each decay-rate tertile group."""
    return nomogram_heatmap(Cohort.shared(spark, folder), "delta_hba")


def nomogram_heatmap_cells_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Patient by nomogram-level visit counts within each g/dL decay-rate tertile group."""
    return nomogram_heatmap(Cohort.shared(spark, folder), "delta_hba_gdl")


PROFILE_CATEGORIES = ("sex_3", "race_4", "scd_genotype_2cat", "rbc_antibodies_new", "rbc_antibodies")
PROFILE_COLUMNS = ("variable", "level", "tertile_group", "n", "pct", "mean", "sd", "median", "p25", "p75",
                   "p_value")


def tertile_subjects(cohort: Cohort, rate: str, keep: tuple[str, ...] = TERTILE_LABELS) -> DataFrame:
    groups = rate_tertiles(cohort, rate).where(F.col("tertile_group").isin(list(keep)))
    subjects = cohort.subjects.withColumnRenamed("patient_1", "patient_id")
    return cut_lineage(join_on_keys(subjects, groups, ["patient_id"]))


def categorical_p_values(rows: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """Per variable: chi-square when every expected count is at least 5, else Fisher exact."""
    long = (rows.select("tertile_group", *[F.col(v).cast("string").alias(v) for v in variables])
                .unpivot(["tertile_group"], list(variables), "variable", "level"))
    cells = cell_counts(long, "tertile_group", "level", by=["variable"])
    chi = chi_square_test(cells, by=["variable"])
    small = chi.where(~(F.col("min_expected") >= MIN_EXPECTED)).select("variable")
    exact = fisher_exact(join_on_keys(cells, small, ["variable"]), by=["variable"]).select(
        "variable", F.col("p_value").alias("_fisher"))
    chosen = join_on_keys(chi, exact, ["variable"], how="left")
    return chosen.select("variable", F.when(F.col("min_expected") >= MIN_EXPECTED, F.col("p_value"))
                                      .otherwise(F.col("_fisher")).alias("p_value"))


def group_profile(rows: DataFrame, numbers: tuple[str, ...], continuous_test: str) -> DataFrame:
    """Continuous and categorical rows per tertile group, with one p-value per variable."""
    cont = continuous_summary(rows, numbers, by=["tertile_group"]).select(
        "variable", F.lit(None).cast("string").alias("level"), "tertile_group", "n",
        F.lit(None).cast("double").alias("pct"), "mean", "sd", "median", "p25", "p75")
    cat = categorical_summary(rows, PROFILE_CATEGORIES, by=["tertile_group"]).select(
        "variable", "level", "tertile_group", "n", "pct",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "median", "p25", "p75")])
    long = (rows.select("tertile_group", *[F.col(v).cast("double").alias(v) for v in numbers])
                .unpivot(["tertile_group"], list(numbers), "variable", "value"))
    if continuous_test == "kruskal":
        cont_p = kruskal_wallis(long, "value", "tertile_group", by=["variable"]).select("variable", "p_value")
    else:
        cont_p = rank_sum_test(long, "value", "tertile_group", TERTILE_LABELS[0], TERTILE_LABELS[2],
                               by=["variable"]).select("variable", "p_value")
    p_values = cont_p.unionByName(categorical_p_values(rows, PROFILE_CATEGORIES))
    table = cont.unionByName(cat)
    return join_on_keys(table, p_values, ["variable"], how="left").select(*PROFILE_COLUMNS)


def tertile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Subject traits across the three decay-rate groups with a test per trait."""
    rows = tertile_subjects(Cohort.shared(spark, folder), "delta_hba")
    return group_profile(rows, ("age_years_2", "height_cm_5", "weight_kg_6", "median_delta_hba"), "kruskal")


def tertile_profile_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Subject traits across the three g/dL decay-rate groups with a test per trait."""
    rows = tertile_subjects(Cohort.shared(spark, folder), "delta_hba_gdl")
    return group_profile(rows, ("age_years_2", "height_cm_5", "weight_kg_6", "median_delta_hba_gdl"), "kruskal")


def tertile_extremes_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Subject traits of the lowest against the highest decay-rate group only."""
    rows = tertile_subjects(Cohort.shared(spark, folder), "delta_hba", keep=(TERTILE_LABELS[0], TERTILE_LABELS[2]))
    return group_profile(rows, ("age_years_2", "height_cm_5", "weight_kg_6", "median_delta_hba"), "rank_sum")


# Visit categories compared between groups, and the test chosen for each; without a choice, the counts decide.
VISIT_CATEGORIES = ("dhtr_likelihood_nomogram_results", "pre_rce_type_screen_new_rbc_alloantibodies", "class_age_unit", "received_a_c_trait_unit")
RESAMPLED = "fisher resampled"
VISIT_CATEGORY_TESTS = {c: RESAMPLED for c in VISIT_CATEGORIES[:3]}


def categorical_tests(cells: DataFrame, chosen: dict[str, str]) -> DataFrame:
    """Test and p-value of each variable of `cell_counts`, by the test `chosen` for it or by the expected counts.

    Columns: variable, test and p_value. A variable with a single group or level
    has no test. Each resampled test draws from the same seed.
    """
    cells = cut_lineage(cells)
    sizes = cells.groupBy("variable").agg(F.count_distinct("_row").alias("groups"), F.count_distinct("_col").alias("levels"))
    comparable = [r["variable"] for r in sizes.where("groups > 1 AND levels > 1").collect()]
    spark, free = cells.sparkSession, [v for v in comparable if v not in chosen]
    out = spark.createDataFrame([], "variable string, test string, p_value double")
    if free:
        left = cut_lineage(cells.where(F.col("variable").isin(free)))
        chi = chi_square_test(left, by=["variable"]).select("variable", (F.col("min_expected") >= MIN_EXPECTED).alias("filled"), "p_value")
        small = cut_lineage(chi.where(~F.col("filled")).select("variable"))
        exact = fisher_exact(join_on_keys(left, small, ["variable"]), by=["variable"]).select("variable", F.lit("fisher").alias("test"), "p_value")
        out = out.unionByName(chi.where("filled").select("variable", F.lit("chi-square").alias("test"), "p_value")).unionByName(exact)
    for variable in (v for v in comparable if v in chosen):
        if chosen[variable] != RESAMPLED:
            raise ValueError(f"unknown test {chosen[variable]!r} for {variable}")
        test = fisher_monte_carlo(spark, cells.where(F.col("variable") == variable), replicates=MONTE_CARLO_REPLICATES, seed=MONTE_CARLO_SEED)
        out = out.unionByName(test.select(F.lit(variable).alias("variable"), F.lit(RESAMPLED).alias("test"), "p_value"))
    return out


def tertile_visit_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Visit categories across the three decay-rate groups, with a test chosen per variable.

    Every level has a row in every group. `p_value` compares all groups and
    `p_extremes` the lowest with the highest.
    """
    cohort = Cohort.shared(spark, folder)
    groups = rate_tertiles(cohort, "delta_hba").select("patient_id", "tertile_group")
    visits = cohort.join_patients(cohort.visit_features.select("patient_id", *VISIT_CATEGORIES), groups)
    cells = cut_lineage(cell_counts(visits.unpivot(["tertile_group"], list(VISIT_CATEGORIES), "variable", "level"), "tertile_group", "level", by=["variable"]))
    table = (cells.select("variable", F.col("_col").alias("level")).distinct()
             .withColumn("tertile_group", F.explode(F.array(*map(F.lit, TERTILE_LABELS)))))
    counts = cells.select("variable", F.col("_col").alias("level"), F.col("_row").alias("tertile_group"), F.col("_o").alias("n"))
    totals = counts.groupBy("variable", "tertile_group").agg(F.sum("n").alias("_all"))
    table = join_on_keys(join_on_keys(table, counts, ["variable", "level", "tertile_group"], how="left"), totals, ["variable", "tertile_group"], how="left")
    table = table.withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    extremes = categorical_tests(cells.where(F.col("_row") != TERTILE_LABELS[1]), VISIT_CATEGORY_TESTS)
    tests = join_on_keys(categorical_tests(cells, VISIT_CATEGORY_TESTS), extremes.select("variable", F.col("p_value").alias("p_extremes")),
                         ["variable"], how="left")
    return join_on_keys(table, tests, ["variable"], how="left").select(
        "variable", "level", "tertile_group", "n", (100.0 * F.col("n") / F.col("_all")).alias("pct"), "test", "p_value", "p_extremes")


EXTREMES_CATEGORIES = ("sex_3", "race_4", "scd_genotype_2cat", "rbc_antibodies", "abo_group_11", "spleen_history",
                       "splenectomy")


def tertile_extremes_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Subject traits of the lowest and highest decay-rate groups, with everyone else under a null group.

    The tests compare the two extreme groups only. Every level has a row in
    every group, with n = 0 where the group lacks it.
    """
    cohort = Cohort.shared(spark, folder)
    numbers = ("age_years_2", "height_cm_5", "weight_kg_6")
    extremes = rate_tertiles(cohort, "delta_hba").where(F.col("tertile_group").isin(TERTILE_LABELS[0], TERTILE_LABELS[2]))
    subjects = cohort.subjects_with_categories.withColumnRenamed("patient_1", "patient_id")
    rows = cut_lineage(join_on_keys(subjects, extremes.select("patient_id", "tertile_group"), ["patient_id"], how="left")
                       .select("tertile_group", *numbers, *EXTREMES_CATEGORIES))
    statistics = ("mean", "sd", "median", "p25", "p75")
    cont = continuous_summary(rows, numbers, by=["tertile_group"]).select(
        "variable", F.lit(None).cast("string").alias("level"), "tertile_group", "n",
        F.lit(None).cast("double").alias("pct"), *statistics)
    long = rows.select("tertile_group", *EXTREMES_CATEGORIES).unpivot(["tertile_group"], list(EXTREMES_CATEGORIES), "variable", "level")
    counts = cut_lineage(long.groupBy("tertile_group", "variable", "level").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("tertile_group", "variable").agg(F.coalesce(F.sum(F.when(F.col("level").isNotNull(), F.col("n"))), F.lit(0)).alias("_all"))
    levels = counts.where(F.col("level").isNotNull()).select("variable", "level").distinct()
    cells = join_on_keys(levels, totals, ["variable"])
    cat = join_on_keys(cells, counts, ["tertile_group", "variable", "level"], how="left").select(
        "variable", "level", "tertile_group", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("_all") > 0, 100.0 * F.coalesce("n", F.lit(0)) / F.col("_all")).alias("pct"),
        *[F.lit(None).cast("double").alias(c) for c in statistics])
    compared = rows.where(F.col("tertile_group").isNotNull())
    values = compared.select("tertile_group", *[F.col(v).cast("double").alias(v) for v in numbers]).unpivot(
        ["tertile_group"], list(numbers), "variable", "value")
    tests = rank_sum_test(values, "value", "tertile_group", TERTILE_LABELS[0], TERTILE_LABELS[2], by=["variable"])
    p_values = tests.select("variable", "p_value").unionByName(categorical_p_values(compared, EXTREMES_CATEGORIES))
    return join_on_keys(cont.unionByName(cat), p_values, ["variable"], how="left").select(*PROFILE_COLUMNS)


def tertile_sex_fisher_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided Fisher exact test of tertile group against sex."""
    rows = tertile_subjects(Cohort.shared(spark, folder), "delta_hba")
    cells = cell_counts(rows, "tertile_group", "sex_3")
    return fisher_exact(cells).select("n", "p_value")


def tertile_race_fisher_monte_carlo(spark: SparkSession, folder: str,
                                    replicates: int = MONTE_CARLO_REPLICATES,
                                    seed: int = MONTE_CARLO_SEED) -> DataFrame:
    """Resampled Fisher test of tertile group against race; the seed fixes the result."""
    rows = tertile_subjects(Cohort.shared(spark, folder), "delta_hba")
    cells = cell_counts(rows, "tertile_group", "race_4")
    return fisher_monte_carlo(spark, cells, replicates=replicates, seed=seed)
