"""Declared schemas of the cohort sheet exports and their readers.

The sheets are raw exports: lab values typed as text, dates as text in the
coding sheets, blanks and junk.  Reading with a declared schema keeps the
column types stable whatever the files hold, and lets Spark prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("patient_1", _L), ("age_years_2", _D), ("sex_3", _S), ("race_4", _S), ("height_cm_5", _D),
    ("weight_kg_6", _D), ("scd_genotype_7", _S), ("abo_group_11", _S), ("d_status_12", _S),
    ("allo_ab_1_yes_0_no", _L), ("h_o_rbc_alloantibodies", _S), ("h_o_rbc_autoantibodies", _S),
    ("h_o_hepatomegaly_splenomegaly", _S), ("h_o_surgical_splenectomy", _S), ("scd_genotype_32", _S),
    ("enrollment_date", _TS),
)

# Lab values of the exchange sheet that arrive as text and are read as numbers.
PROCEDURE_LAB_TEXT = (
    "goal_target_post_rce_hct_percent", "goal_target_post_rce_hb_s_percent",
    "pre_rce_hb_g_d_l", "pre_rce_hb_a1_percent", "pre_rce_hb_a2_percent", "pre_a_percent",
    "pre_rce_hb_s_percent", "pre_rce_hb_c_percent", "post_rce_hb_g_d_l", "post_rce_hct_percent",
    "post_rce_hb_a1_percent", "post_rce_hb_a2_percent", "post_a_percent", "post_rce_hb_s_percent",
    "post_rce_hb_c_percent",
)

PROCEDURES = _schema(
    ("patient_id", _L), ("rce_procedure_number", _L), ("alloab_1_yes_0_no", _L), ("date_of_rce", _TS),
    ("days_between_exchanges", _D), ("number_ed_visit_since_previous_rce", _L),
    ("number_hospitalizations_since_previous_rce", _L), ("simple_rbc_transfusion_since_previous_rce", _S),
    ("goal_target_post_rce_hct_percent", _S), ("goal_target_post_rce_hb_s_percent", _S),
    ("pre_rce_type_screen_new_rbc_alloantibodies", _S), ("pre_rce_hb_g_d_l", _S),
    ("pre_rce_hb_a1_percent", _S), ("pre_rce_hb_a2_percent", _S), ("pre_a_percent", _S),
    ("pre_rce_hb_s_percent", _S), ("pre_rce_hb_c_percent", _S), ("post_rce_hb_g_d_l", _S),
    ("post_rce_hct_percent", _S), ("post_rce_hb_a1_percent", _S), ("post_rce_hb_a2_percent", _S),
    ("post_a_percent", _S), ("post_rce_hb_s_percent", _S), ("post_rce_hb_c_percent", _S),
    ("dhtr_likelihood_nomogram_results", _S), ("number_of_rbc_units_used_in_rce", _L),
    ("total_prbc_volume_used_in_rce_m_l", _D), ("fcr_percent", _D), ("rce_procedure_completed", _S),
    ("any_additional_comments", _S), ("workbook", _S), ("sheet_row", _L),
)

ED_CODING = _schema(
    ("patient_id", _L), ("data_of_rce", _S),
    *[(f"reason_{i}", _S) for i in range(1, 9)],
    ("reason_9", _D), ("reason_10", _B), ("if_other_list", _S), ("workbook", _S), ("sheet_row", _L),
)

ADMISSION_CODING = _schema(
    ("patient_id", _L), ("data_of_rce", _S),
    *[(f"reason_{i}", _S) for i in range(1, 6)],
    ("reason_6", _D), ("reason_7", _B), ("if_other_list", _S), ("workbook", _S), ("sheet_row", _L),
)

UNIT_AGES = _schema(
    ("tms_patnum", _L), ("tms_dateoftrnsfsn", _S), ("unit_number", _S), ("product_code", _S),
    ("age_of_unit", _D), ("irradiated", _B),
)

HEADER_LABELS = _schema(("sheet", _S), ("position", _L), ("raw_header", _S))

SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "procedures": PROCEDURES,
    "ed_coding": ED_CODING,
    "admission_coding": ADMISSION_CODING,
    "unit_ages": UNIT_AGES,
    "header_labels": HEADER_LABELS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, files: Iterable[str] | None = None) -> DataFrame:
    """Read one sheet export from `folder` with its declared schema, or only these files of it."""
    paths = sorted(files) if files else [table_path(folder, name)]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)
