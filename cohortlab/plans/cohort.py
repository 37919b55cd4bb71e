"""Preparation of the analysis tables from the raw sheet exports.

``Cohort`` reads the six sheet exports of one folder and derives, lazily and
once per instance, every table the reports read:

* ``lines``: exchange-sheet lines of included patients, lab text as numbers;
* ``visits``: the ordered per-patient visit series with day gaps and the
  28-day decay rate of the HbA share (percentage points) and of the HbA amount
  (g/dL);
* ``subjects``: cleaned subject lines with antibody and genotype groups and a
  screening flag rolled up from the patient's visits;
* ``ed_events`` / ``admission_events``: long (patient, date, slot, code) rows
  of the coding sheets, with ids filled down and codes cleaned;
* ``unit_rows`` and ``visit_units``: blood units per visit day.

Study constants (excluded patients, the rate period, code lists, baselines)
are module constants and constructor arguments, not hidden in the code.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import columns as C
from cohortlab.operators.common import crowded_keys, join_dealt
from cohortlab.operators.sequence import day_key, fill_down, linked_series
from cohortlab.session import deal_finely, ship_package
from cohortlab.sources.releases import input_files
from cohortlab.sources.tables import PROCEDURE_LAB_TEXT, read_table
from cohortlab.sources.workspace import cut_lineage

# Patients removed from the analysis (a known protocol deviation).
EXCLUDED_PATIENTS = (52,)
# Rates are expressed per this many days.
RATE_PERIOD_DAYS = 28
# Manual corrections: these patients have RBC antibodies whatever the sheet says.
ANTIBODY_CORRECTIONS = (32, 34)
# Genotype groups of the comparisons.
GENOTYPE_GROUPS = {
    "Group 1 - SS/SBO thal": ("SS", "SB0 thal"),
    "Group 2 - SC": ("SC",),
}
# Unit-age bands in days: below 12, 12 to 34 inclusive, above 34.
UNIT_AGE_BANDS = (12.0, 34.0, ("minor 12 days", "between 12 and 34 days", "more 34 days"))

# Shares that make up the HbA amount: A1, A2 and C percentages of total Hb.
PRE_SHARES = ("pre_rce_hb_a1_percent", "pre_rce_hb_a2_percent", "pre_rce_hb_c_percent")
POST_SHARES = ("post_rce_hb_a1_percent", "post_rce_hb_a2_percent", "post_rce_hb_c_percent")
ABSOLUTE_REQUIRED = ("pre_rce_hb_g_d_l", *PRE_SHARES, "post_rce_hb_g_d_l", *POST_SHARES)

# What the visit series and its reports need of an exchange-sheet line; comments and other free text stay behind.
LINE_COLUMNS = ("workbook", "sheet_row", "patient_id", "date_of_rce", "dhtr_likelihood_nomogram_results",
                "pre_rce_type_screen_new_rbc_alloantibodies", *PROCEDURE_LAB_TEXT)

PERCENT_COLUMNS = (
    "workbook", "sheet_row", "patient_id", "date_of_rce", "visit_number", "rce_procedure", "gap_days",
    "pre_a_percent", "post_a_percent", "delta_hba", "goal_target_post_rce_hct_percent",
    "goal_target_post_rce_hb_s_percent", "post_rce_hct_percent", "dhtr_likelihood_nomogram_results",
)
ABSOLUTE_COLUMNS = (
    "workbook", "sheet_row", "patient_id", "date_of_rce", "visit_number", "gap_days", "hba_gdl_pre",
    "hba_gdl_post", "delta_hba_gdl",
)
# What the models and correlations need of a visit.
MODEL_COLUMNS = (
    "workbook", "sheet_row", "patient_id", "delta_hba", "delta_hba_gdl", "pre_a_percent", "post_a_percent", "hba_gdl_pre", "hba_gdl_post",
    "goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent", "pre_rce_hb_s_percent", "post_rce_hb_s_percent",
    "pre_rce_type_screen_new_rbc_alloantibodies", "dhtr_likelihood_nomogram_results", "gap_days", "mean_age_unit", "class_age_unit",
    "received_a_c_trait_unit",
)
SUBJECT_COVARIATES = ("rbc_antibodies_new", "age_years_2", "height_cm_5", "weight_kg_6", "sex_3", "scd_genotype_2cat")
SUBJECT_COLUMNS = (
    "patient_1", "age_years_2", "height_cm_5", "weight_kg_6", "sex_3", "race_4", "scd_genotype_7",
    "scd_genotype_2cat", "rbc_antibodies", "count_yes", "identif_rbc_alloantibodies", "rbc_antibodies_new",
    "h_o_rbc_alloantibodies", "h_o_rbc_autoantibodies",
)
EVENT_COLUMNS = ("workbook", "sheet_row", "patient_id", "data_of_rce", "name", "value")
UNIT_COLUMNS = ("workbook", "sheet_row", "patient_id", "date_of_rce", "unit_number", "product_code",
                "age_of_unit")


def decay_rate(after: Column, next_before: Column, next_gap: Column, period: int = RATE_PERIOD_DAYS) -> Column:
    """(value after this visit - value before the next) / days to the next visit x period."""
    return C.per_28_days(after - next_before, next_gap, period)


def exchange_lines(raw: DataFrame, excluded: tuple[int, ...] = EXCLUDED_PATIENTS) -> DataFrame:
    """Exchange-sheet lines with a patient that is not excluded; lab text as numbers, raw text of the HbA parts kept."""
    kept = raw.select(*LINE_COLUMNS).where(F.col("patient_id").isNotNull() & ~F.col("patient_id").isin(list(excluded)))
    parsed = {name: C.parse_number(name) for name in PROCEDURE_LAB_TEXT}
    kept_raw = {f"raw_{name}": F.col(name) for name in ABSOLUTE_REQUIRED}
    return (kept.withColumns(kept_raw).withColumns(parsed)
                .withColumn("date_of_rce", F.to_date("date_of_rce")))


def visit_lines(lines: DataFrame) -> DataFrame:
    """Lines that are visits: both HbA shares present; HbA amounts and the nomogram text derived."""
    kept = lines.where(F.col("pre_a_percent").isNotNull() & F.col("post_a_percent").isNotNull())
    return kept.withColumns({
        "hba_gdl_pre": C.component_amount("pre_rce_hb_g_d_l", PRE_SHARES),
        "hba_gdl_post": C.component_amount("post_rce_hb_g_d_l", POST_SHARES),
        "dhtr_likelihood_nomogram_results": C.null_if_equal("dhtr_likelihood_nomogram_results", "N/A"),
    })


def visit_series(lines: DataFrame) -> DataFrame:
    """Number the visits of each patient by (date, workbook, sheet line); add gaps and decay rates.

    Repeated lines are separate visits.  gap_days is the day difference to the
    previous visit; the rates compare this visit's value after the exchange with
    the next visit's value before it, per 28 days of the gap to the next visit.
    """
    linked = linked_series(
        visit_lines(lines).withColumn("_day", day_key(F.col("date_of_rce"))), "patient_id", ["_day", "workbook", "sheet_row"], "visit_number",
        previous={"date_of_rce": "_prev_date"},
        following={"date_of_rce": "_next_date", "pre_a_percent": "_next_pre", "hba_gdl_pre": "_next_gdl_pre"})
    next_gap = F.datediff("_next_date", "date_of_rce")
    return (linked.withColumns({
        "rce_procedure": F.concat(F.lit("Procedure"), F.col("visit_number").cast("string")),
        "gap_days": F.datediff("date_of_rce", "_prev_date").cast("long"),
        "delta_hba": decay_rate(F.col("post_a_percent"), F.col("_next_pre"), next_gap),
        "delta_hba_gdl": decay_rate(F.col("hba_gdl_post"), F.col("_next_gdl_pre"), next_gap),
    }).drop("_day", "_prev_date", "_next_date", "_next_pre", "_next_gdl_pre"))


def with_unit_features(visits: DataFrame) -> DataFrame:
    """Add the band of `mean_age_unit`, HbC before and after, and whether HbC rose in the exchange."""
    low, high, labels = UNIT_AGE_BANDS
    return visits.withColumns({
        "class_age_unit": C.threshold_bands("mean_age_unit", low, high, labels),
        "pre_hbc": F.col("pre_rce_hb_c_percent"),
        "post_hbc": F.col("post_rce_hb_c_percent"),
        "received_a_c_trait_unit": C.increase_flag("pre_rce_hb_c_percent", "post_rce_hb_c_percent"),
    })


class Cohort:
    """Lazily derived analysis tables of one folder of sheet exports.

    All of them come from the files that the folder holds when the cohort is
    made, also if files are added before a table is first used.
    """

    _shared: dict[tuple, "Cohort"] = {}
    _held: dict[tuple, "Cohort"] = {}

    def __init__(self, spark: SparkSession, folder: str, excluded: tuple[int, ...] = EXCLUDED_PATIENTS, files: dict | None = None):
        self.spark = spark
        self.folder = folder
        self.excluded = tuple(excluded)
        self.files = input_files(spark, folder) if files is None else files
        self._derived: dict[tuple, DataFrame] = {}
        ship_package(spark)
        self.deal_finely()

    @classmethod
    def shared(cls, spark: SparkSession, folder: str, excluded: tuple[int, ...] = EXCLUDED_PATIENTS) -> "Cohort":
        """The cohort of `folder` for this Spark application, derived once and reused by every report.

        Reports of one application then read the same stored visit series,
        subject lines and patient groups instead of deriving them again. Once a
        file of the folder is added, replaced or removed, the next report gets a
        new derivation.
        """
        key = (spark.sparkContext.applicationId, folder.rstrip("/"), tuple(excluded))
        if key in cls._held:
            return cls._held[key]
        files = input_files(spark, folder)
        cohort = cls._shared.get(key)
        if cohort is None or cohort.files != files:
            cohort = cls._shared[key] = cls(spark, folder, excluded, files)
        cohort.deal_finely()
        return cohort

    def deal_finely(self) -> None:
        """Have shuffles of this session deal rows to as many tasks as this cohort's files need."""
        deal_finely(self.spark, sum(length for files in self.files.values() for *_, length in files))

    @contextmanager
    def held(self) -> Iterator["Cohort"]:
        """Within this block, `shared` returns this cohort for its folder, whatever happens to the files."""
        key = (self.spark.sparkContext.applicationId, self.folder.rstrip("/"), self.excluded)
        self._held[key] = self
        try:
            yield self
        finally:
            del self._held[key]

    def input_unchanged(self) -> bool:
        """Whether every file that this cohort reads is still the same."""
        now = input_files(self.spark, self.folder)
        return all(files <= now.get(name, frozenset()) for name, files in self.files.items())

    def derived(self, key: tuple, build) -> DataFrame:
        """A table derived from this cohort by `build()`, built once per key."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, [path for path, *_ in self.files.get(name, ())])

    def _included(self, column: str) -> Column:
        return F.col(column).isNotNull() & ~F.col(column).isin(list(self.excluded))

    # -- exchange sheet -------------------------------------------------------------------------

    @cached_property
    def lines(self) -> DataFrame:
        """Exchange-sheet lines of included patients; lab text as numbers."""
        return exchange_lines(self.read("procedures"), self.excluded)

    @cached_property
    def visits(self) -> DataFrame:
        """Visit series: lines with both HbA shares, numbered per patient by (date, workbook, line).

        Nearly every report reads the series more than once (rates, ranks,
        covariates), so it is stored in the shared folder on first use and
        every later plan reads the columns it needs from that copy.
        """
        return cut_lineage(visit_series(self.lines.drop(*[f"raw_{name}" for name in ABSOLUTE_REQUIRED])))

    @cached_property
    def crowded_patients(self) -> DataFrame:
        """Patients with so many visits that joins by patient deal them to several tasks."""
        return cut_lineage(crowded_keys(self.visits, "patient_id"))

    def join_patients(self, visits: DataFrame, patients: DataFrame, how: str = "inner") -> DataFrame:
        """Rows of visits joined to rows of patients on patient_id, null matching null."""
        return join_dealt(visits, patients, "patient_id", self.crowded_patients, how)

    @cached_property
    def visits_percent(self) -> DataFrame:
        return self.visits.select(*PERCENT_COLUMNS)

    @cached_property
    def visits_absolute(self) -> DataFrame:
        return self.visits.select(*ABSOLUTE_COLUMNS)

    # -- subjects -------------------------------------------------------------------------------

    @cached_property
    def screening_rollup(self) -> DataFrame:
        """Per patient: visits whose screen found new alloantibodies; null if any screen is missing."""
        screen = F.col("pre_rce_type_screen_new_rbc_alloantibodies")
        return (self.visits.groupBy("patient_id")
                    .agg(F.when(F.count(screen) == F.count(F.lit(1)), F.count_if(screen == "Yes"))
                          .cast("long").alias("count_yes")))

    @cached_property
    def subjects(self) -> DataFrame:
        """Subject lines of included patients (repeated lines stay) with derived groups."""
        raw = self.read("patients").where(self._included("patient_1"))
        allo, auto = F.col("h_o_rbc_alloantibodies"), F.col("h_o_rbc_autoantibodies")
        derived = raw.withColumns({
            "race_4": F.when(F.col("race_4") == "Hispanic", F.lit("other")).otherwise(F.col("race_4")),
            "rbc_antibodies": F.when(F.col("patient_1").isin(list(ANTIBODY_CORRECTIONS)), F.lit("Yes"))
                               .otherwise(C.any_of_flag(F.col("allo_ab_1_yes_0_no") == 1, auto == "Yes")),
            "scd_genotype_2cat": C.recode("scd_genotype_7", GENOTYPE_GROUPS, keep_unmapped=False),
        })
        rollup = self.screening_rollup.withColumnRenamed("patient_id", "_pid")
        joined = (derived.join(rollup, derived["patient_1"] == rollup["_pid"], "left").drop("_pid"))
        identif = (F.when(F.col("count_yes") > 0, F.lit("Yes")).when(F.col("count_yes") == 0, F.lit("No")))
        history = (allo == "Yes") | (auto == "Yes")
        neither = (allo == "No") & (auto == "No")
        joined = joined.withColumn("identif_rbc_alloantibodies", identif)
        found = F.col("identif_rbc_alloantibodies")
        return cut_lineage(joined.withColumn(
            "rbc_antibodies_new",
            F.when(history & (found == "No"), F.lit("Group 1"))
             .when(neither & (found == "Yes"), F.lit("Group 2"))
             .when(history & (found == "Yes"), F.lit("Group 3"))
             .when(neither & (found == "No"), F.lit("Group 4"))))

    @cached_property
    def subjects_prepared(self) -> DataFrame:
        return self.subjects.select(*SUBJECT_COLUMNS)

    @cached_property
    def subjects_with_categories(self) -> DataFrame:
        """Subject lines with the blood group label and the spleen history flag."""
        return self.subjects.withColumns({
            "blood_group": C.composite_label(["G:", F.col("abo_group_11"), " - ", F.col("d_status_12")]),
            "spleen_history": C.binarize("h_o_hepatomegaly_splenomegaly", "No", "Yes"),
            "splenectomy": F.col("h_o_surgical_splenectomy"),
        })

    @cached_property
    def subject_categories(self) -> DataFrame:
        """Blood group label and spleen history used by the subject comparisons."""
        return self.subjects_with_categories.select("patient_1", "blood_group", "spleen_history", "splenectomy")

    # -- coding sheets --------------------------------------------------------------------------

    def events(self, sheet: str) -> DataFrame:
        """Long (patient, date, slot, code) rows of one coding sheet; nothing is dropped."""
        raw = self.read(sheet)
        filled = fill_down(raw, "workbook", "sheet_row", "patient_id")
        ids = ["workbook", "sheet_row", "patient_id", "data_of_rce"]
        slots = [f for f in raw.schema.fields if f.name not in ids]
        wide = filled.select("workbook", "sheet_row", "patient_id",
                             C.parse_ymd_date("data_of_rce").alias("data_of_rce"),
                             *[C.code_text(f.name, f.dataType).alias(f.name) for f in slots])
        long = wide.unpivot(ids, [f.name for f in slots], "name", "value")
        return long.withColumn("value", C.clean_event_code("value")).select(*EVENT_COLUMNS)

    @cached_property
    def ed_events(self) -> DataFrame:
        return self.events("ed_coding")

    @cached_property
    def admission_events(self) -> DataFrame:
        return self.events("admission_coding")

    def codes_per_visit_day(self, sheet: str) -> DataFrame:
        """Non-null codes per (patient, date) of a coding sheet; 0 when a line has none."""
        events = self.ed_events if sheet == "ed" else self.admission_events
        return (events.groupBy("patient_id", "data_of_rce")
                      .agg(F.count("value").alias("n_codes"),
                           F.count_distinct("workbook", "sheet_row").alias("n_lines")))

    # -- units ----------------------------------------------------------------------------------

    @cached_property
    def unit_rows(self) -> DataFrame:
        """Unit rows with the transfusion date read as a date."""
        return (self.read("unit_ages")
                    .withColumn("transfusion_date", C.parse_ymd_date("tms_dateoftrnsfsn")))

    @cached_property
    def visit_units(self) -> DataFrame:
        """Every visit with the units given that day; a visit without units appears once."""
        units = self.unit_rows.select(F.col("tms_patnum").alias("_pid"), F.col("transfusion_date").alias("_day"),
                                      "unit_number", "product_code", "age_of_unit")
        visits = self.visits.select("workbook", "sheet_row", "patient_id", "date_of_rce")
        joined = visits.join(units, (visits["patient_id"] == units["_pid"]) & (visits["date_of_rce"] == units["_day"]),
                             "left")
        return joined.select(*UNIT_COLUMNS)

    @cached_property
    def unit_age_per_visit_day(self) -> DataFrame:
        """Mean age of the units of each (patient, day), over non-null ages; aggregated before any join."""
        return (self.unit_rows.where(F.col("tms_patnum").isNotNull() & F.col("transfusion_date").isNotNull())
                    .groupBy(F.col("tms_patnum").alias("_pid"), F.col("transfusion_date").alias("_day"))
                    .agg(F.avg("age_of_unit").alias("mean_age_unit")))

    @cached_property
    def visit_features(self) -> DataFrame:
        """Per-visit model covariates: mean unit age, its band, and whether HbC rose in the exchange."""
        ages = self.unit_age_per_visit_day
        joined = self.visits.join(ages, (F.col("patient_id") == ages["_pid"]) & (F.col("date_of_rce") == ages["_day"]),
                                  "left").drop("_pid", "_day")
        return with_unit_features(joined)

    @cached_property
    def model_frame(self) -> DataFrame:
        """Visits with visit, unit and subject covariates; repeated subject lines repeat visits.

        The model reports fit many models (one per screened covariate) on this
        frame, so it is checkpointed once and every model branch scans the copy.
        Visits are shuffled once, by patient, as the unit ages of a patient's days
        come as one map, and stored with the rows of a patient together. Those of a
        crowded patient are dealt by day.
        """
        crowded = F.broadcast(self.crowded_patients.select(F.col("patient_id").alias("_crowded"), "_parts"))
        place, parts = ["patient_id", "_part"], F.coalesce("_parts", F.lit(1))

        def dealt(rows: DataFrame, part: Column) -> DataFrame:
            found = rows.join(crowded, F.col("patient_id") == F.col("_crowded"), "left")
            return found.withColumn("_part", part).drop("_crowded", "_parts")

        by_day = F.pmod(F.xxhash64("date_of_rce"), parts)
        ages = self.unit_age_per_visit_day.select(F.col("_pid").alias("patient_id"), F.col("_day").alias("date_of_rce"), "mean_age_unit")
        of_days = F.map_from_entries(F.collect_list(F.struct("date_of_rce", "mean_age_unit"))).alias("_ages")
        subjects = self.subjects.select(F.col("patient_1").alias("patient_id"), *SUBJECT_COVARIATES)
        joined = (dealt(self.visits, by_day).join(dealt(ages, by_day).groupBy(*place).agg(of_days), place, "left")
                  .join(dealt(subjects, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))), place, "left")
                  .withColumn("mean_age_unit", F.col("_ages")[F.col("date_of_rce")]))
        return cut_lineage(with_unit_features(joined).select(*MODEL_COLUMNS, *SUBJECT_COVARIATES).sortWithinPartitions("patient_id"))
