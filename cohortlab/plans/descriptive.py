"""Descriptive reports over the prepared tables: roll-ups, frequencies, audits, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import code_text
from cohortlab.operators.common import distinct_with_null, join_on_keys
from cohortlab.operators.ranks import exact_quantiles, value_positions
from cohortlab.operators.summaries import categorical_summary, continuous_summary, summarise_values
from cohortlab.plans.cohort import ABSOLUTE_REQUIRED, Cohort, visit_lines


def patient_rate_means(cohort: Cohort, rate: str = "delta_hba") -> DataFrame:
    """Per patient of the visit series: y = mean of its non-null rates (null if none)."""
    return cohort.visits.groupBy("patient_id").agg(F.avg(rate).alias("y"))


def subject_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient roll-up of the visit series and its decay rates."""
    visits = Cohort.shared(spark, folder).visits
    d = F.col("delta_hba")
    rollup = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_visits"), F.count(d).cast("long").alias("n_rates"),
        F.avg(d).alias("mean_skip"),
        F.when(F.count(d) == F.count(F.lit(1)), F.avg(d)).alias("mean_strict"),
        F.when(F.count(d) >= 2, F.stddev_samp(d)).alias("sd"),
        F.min(d).alias("min"), F.max(d).alias("max"))
    medians = exact_quantiles(visits, ["patient_id"], "delta_hba", {"median": 0.5}).drop("n")
    out = join_on_keys(rollup, medians, ["patient_id"], how="left")
    return out.select("patient_id", "n_visits", "n_rates", "mean_skip", "mean_strict", "sd", "median",
                      "min", "max")


def rate_by_genotype_group(spark: SparkSession, folder: str) -> DataFrame:
    """Patient count, mean and spread of per-patient mean decay rates by genotype group."""
    cohort = Cohort.shared(spark, folder)
    y = patient_rate_means(cohort)
    groups = cohort.subjects.select(F.col("patient_1").alias("_pid"), "scd_genotype_2cat")
    joined = y.join(groups, y["patient_id"] == groups["_pid"], "left")
    return joined.groupBy("scd_genotype_2cat").agg(
        F.count(F.lit(1)).cast("long").alias("n_patients"), F.count("y").cast("long").alias("n_rated"),
        F.avg("y").alias("mean_rate"), F.when(F.count("y") >= 2, F.stddev_samp("y")).alias("sd_rate"))


def visit_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit covariates of the rate models: mean unit age, its band, HbC rise."""
    return Cohort.shared(spark, folder).visit_features.select(
        "workbook", "sheet_row", "patient_id", "date_of_rce", "mean_age_unit", "class_age_unit", "pre_hbc",
        "post_hbc", "received_a_c_trait_unit")


def subject_category_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Blood group label and spleen history flag per subject line."""
    return Cohort.shared(spark, folder).subject_categories


def visit_missing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Visit lines lacking a value needed for the g/dL amounts, once per missing cell."""
    visits = visit_lines(Cohort.shared(spark, folder).lines)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("raw"),
                               F.col(c).alias("number")) for c in ABSOLUTE_REQUIRED])
    long = visits.select("workbook", "sheet_row", "patient_id", "date_of_rce", F.explode(cells).alias("_c"))
    raw = F.col("_c.raw")
    return (long.where(F.col("_c.number").isNull())
                .select("workbook", "sheet_row", "patient_id", "date_of_rce",
                        F.col("_c.column_name").alias("column_name"),
                        F.when(F.trim(raw) == "", F.lit(None).cast("string")).otherwise(raw).alias("raw_value")))


# Columns whose missing values make up each audit of the visit series.
AUDITS = {"rate": ("delta_hba", "post_a_percent", "pre_a_percent", "gap_days"), "components": ABSOLUTE_REQUIRED}


def visit_row_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with missing values, once per missing value, and the visits left without them.

    A visit's position counts all visits by patient and visit number. Positions
    come from counts per patient, so no task sees the whole series in order.
    """
    visits = Cohort.shared(spark, folder).visits
    before = value_positions(visits, [], "patient_id").select(F.col("_v").alias("patient_id"), "_before")
    placed = join_on_keys(visits, before, ["patient_id"])
    placed = placed.withColumn("position", (F.col("_before") + F.col("visit_number")).cast("long"))
    parts = []
    for audit, columns in AUDITS.items():
        missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
        times = F.sequence(F.lit(1), F.greatest(missing, F.lit(1)))
        parts.append(placed.withColumn("_times", F.explode(times)).select(
            F.lit(audit).alias("audit"), F.when(missing > 0, "picked").otherwise("kept").alias("selection"),
            "position", "workbook", "sheet_row", "patient_id", "date_of_rce"))
    return parts[0].unionByName(parts[1])


def subject_rate_range_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Range and type-7 interquartile range of each patient's decay rates; null without a rate."""
    visits = Cohort.shared(spark, folder).visits.select("patient_id", "delta_hba")
    quartiles = exact_quantiles(visits, ["patient_id"], "delta_hba", {"p0": 0.0, "p25": 0.25, "p75": 0.75, "p100": 1.0})
    spread = join_on_keys(visits.select("patient_id").distinct(), quartiles, ["patient_id"], how="left")
    return spread.select("patient_id", (F.col("p100") - F.col("p0")).alias("range"), (F.col("p75") - F.col("p25")).alias("iqr"))


def visit_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Coded events per (sheet, patient, date); lines without a code count as zero."""
    cohort = Cohort.shared(spark, folder)
    parts = []
    for sheet, events in (("ed", cohort.ed_events), ("admission", cohort.admission_events)):
        parts.append(events.groupBy("patient_id", "data_of_rce").agg(
            F.count_distinct("workbook", "sheet_row").cast("long").alias("n_lines"),
            F.count("value").cast("long").alias("n_codes")).select(
            F.lit(sheet).alias("sheet"), "patient_id", "data_of_rce", "n_lines", "n_codes"))
    return parts[0].unionByName(parts[1])


def distinct_patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct patients (a null id counting once) of each prepared table."""
    cohort = Cohort.shared(spark, folder)
    tables = (("prepare_visits_percent", cohort.visits, "patient_id"),
              ("prepare_visits_absolute", cohort.visits, "patient_id"),
              ("prepare_subjects", cohort.subjects, "patient_1"),
              ("prepare_ed_events", cohort.ed_events, "patient_id"),
              ("prepare_admission_events", cohort.admission_events, "patient_id"),
              ("prepare_unit_ages", cohort.visit_units, "patient_id"))
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"), distinct_with_null(col).alias("patients"))
               .select(F.lit(name).alias("table_name"), "rows", "patients") for name, df, col in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_frequencies(events: DataFrame) -> DataFrame:
    """(value, n) over all rows of a long event table, null being a value."""
    return events.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("n"))


def ed_code_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency table of cleaned emergency-visit codes."""
    return code_frequencies(Cohort.shared(spark, folder).ed_events)


def admission_code_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency table of cleaned hospital-admission codes."""
    return code_frequencies(Cohort.shared(spark, folder).admission_events)


def antibody_group_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Observed combinations of the derived antibody group and its inputs."""
    keys = ["rbc_antibodies_new", "h_o_rbc_alloantibodies", "h_o_rbc_autoantibodies", "identif_rbc_alloantibodies"]
    return Cohort.shared(spark, folder).subjects.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))


def nomogram_facet_points(spark: SparkSession, folder: str) -> DataFrame:
    """Pre against post HbA share per nomogram level, with multiplicity."""
    keys = ["dhtr_likelihood_nomogram_results", "pre_a_percent", "post_a_percent"]
    return Cohort.shared(spark, folder).visits.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))


SUBJECT_CATEGORIES = ("sex_3", "race_4", "scd_genotype_2cat", "rbc_antibodies", "rbc_antibodies_new",
                      "identif_rbc_alloantibodies")


def subject_categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Level counts, percentages and missing counts of the subject categories."""
    return categorical_summary(Cohort.shared(spark, folder).subjects, SUBJECT_CATEGORIES)


VISIT_MEASURES = ("pre_a_percent", "post_a_percent", "delta_hba", "gap_days", "goal_target_post_rce_hct_percent",
                  "post_rce_hct_percent")


def visit_measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """n, missing, mean, sd, median, range and type-2 quartiles of the main visit measures."""
    return continuous_summary(Cohort.shared(spark, folder).visits, VISIT_MEASURES)


def within_subject_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Median and quartiles over patients of each patient's decay-rate standard deviation."""
    visits = Cohort.shared(spark, folder).visits
    parts = []
    for measure in ("delta_hba", "delta_hba_gdl"):
        sds = (visits.groupBy("patient_id").agg(F.when(F.count(measure) >= 2, F.stddev_samp(measure)).alias("sd"))
                     .where(F.col("sd").isNotNull()))
        parts.append(sds.select(F.lit(measure).alias("measure"), "sd"))
    long = parts[0].unionByName(parts[1])
    summary = summarise_values(long, ["measure"], "sd")
    return summary.select("measure", F.col("n").alias("n_patients"), "median", "p25", "p75")


def unit_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Type-7 quantiles, range and IQR of blood-unit age per product code over all unit rows."""
    units = Cohort.shared(spark, folder).read("unit_ages").where(F.col("age_of_unit").isNotNull())
    q = exact_quantiles(units, ["product_code"], "age_of_unit",
                        {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}, qtype=7)
    return q.select("product_code", "n", "p0", "p25", "p50", "p75", "p100",
                    (F.col("p100") - F.col("p0")).alias("range"), (F.col("p75") - F.col("p25")).alias("iqr"))


BASELINE_NUMBERS = ("age_years_2", "height_cm_5", "weight_kg_6")
BASELINE_CATEGORIES = ("sex_3", "race_4", "scd_genotype_2cat")
# Numbers with fewer distinct values than this are summarised as categories.
CATEGORY_DISTINCT_LIMIT = 10


def baseline_table_by_antibody_group(spark: SparkSession, folder: str) -> DataFrame:
    """Subject traits overall and per antibody group: continuous and categorical rows."""
    subjects = Cohort.shared(spark, folder).subjects.where(F.col("rbc_antibodies_new").isNotNull())
    rows = subjects.withColumn("group_name", F.explode(F.array(F.lit("Overall"), F.col("rbc_antibodies_new"))))
    distinct = subjects.agg(*[F.count_distinct(c).alias(c) for c in BASELINE_NUMBERS])
    kinds = distinct.unpivot([], list(BASELINE_NUMBERS), "variable", "_distinct")
    cont = continuous_summary(rows, BASELINE_NUMBERS, by=["group_name"])
    cont = (join_on_keys(cont, kinds, ["variable"])
            .where(F.col("_distinct") >= CATEGORY_DISTINCT_LIMIT)
            .select("variable", F.lit(None).cast("string").alias("level"), "group_name", "n",
                    F.lit(None).cast("double").alias("pct"), "mean", "sd", "median", "p25", "p75"))
    as_text = rows.select("group_name", *[code_text(c, rows.schema[c].dataType).alias(c) for c in BASELINE_NUMBERS],
                          *BASELINE_CATEGORIES)
    cat = categorical_summary(as_text, [*BASELINE_NUMBERS, *BASELINE_CATEGORIES], by=["group_name"])
    cat = join_on_keys(cat, kinds, ["variable"], how="left")
    cat = (cat.where(F.col("_distinct").isNull() | (F.col("_distinct") < CATEGORY_DISTINCT_LIMIT))
              .select("variable", "level", "group_name", "n", "pct",
                      *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "median", "p25", "p75")]))
    return cont.unionByName(cat)
