"""Exclusions and manual corrections of subjects that are kept in tables, not in code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import any_of_flag
from cohortlab.operators.common import join_on_keys
from cohortlab.sources.workspace import write_table

AUDIT_COLUMNS = ("rule", "patient_id", "column_name", "new_value", "n_lines", "n_changed")


def with_antibody_flag(lines: DataFrame) -> DataFrame:
    """Subject lines with `rbc_antibodies` as the sheet has it, before any correction."""
    return lines.withColumn("rbc_antibodies", any_of_flag(F.col("allo_ab_1_yes_0_no") == 1, F.col("h_o_rbc_autoantibodies") == "Yes"))


def audited_subject_rules(lines: DataFrame, exclusions: DataFrame, corrections: DataFrame, path: str, subject: str = "patient_1") -> DataFrame:
    """Apply rule tables to subject lines, write the corrected lines to `path`, and return what each rule did.

    `exclusions` has patient_id; `corrections` has patient_id, column_name and
    new_value (text; null clears the cell) for text columns of `lines`.
    Exclusions come first. Equal rules count once; of two values for one cell the
    larger is used, and both rules are reported.

    One row per rule, also if it finds nothing: rule, patient_id, column_name,
    new_value, n_lines (lines dropped or corrected) and n_changed (corrected
    lines that had another value before; null for exclusions).
    """
    exclusions, corrections = exclusions.select("patient_id").distinct(), corrections.select("patient_id", "column_name", "new_value").distinct()
    keyed = lines.withColumn("patient_id", F.col(subject))
    kept = keyed.join(exclusions, "patient_id", "left_anti")
    # both tables may be long, so a patient's corrections travel as one map and Spark picks the join
    cells = (corrections.groupBy("patient_id", "column_name").agg(F.max("new_value").alias("new_value"))
             .groupBy("patient_id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("new_values")))
    texts = [f.name for f in lines.schema.fields if f.dataType.simpleString() == "string"]
    corrected = kept.join(cells, "patient_id", "left").withColumns({
        c: F.when(F.map_contains_key("new_values", F.lit(c)), F.col("new_values")[c]).otherwise(F.col(c)) for c in texts})
    write_table(corrected.select(*lines.columns), path)

    dropped = keyed.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_lines"))
    excluded = join_on_keys(exclusions, dropped, ["patient_id"], how="left").withColumns({
        "rule": F.lit("exclusion"), "column_name": F.lit(None).cast("string"), "new_value": F.lit(None).cast("string"), "n_changed": F.lit(None).cast("long")})
    before = kept.select("patient_id", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value")) for c in texts])))
    before = before.groupBy("patient_id", "column_name", "old_value").agg(F.count(F.lit(1)).alias("lines"))
    changed = F.when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.col("lines")).otherwise(0)
    applied = (corrections.join(before, ["patient_id", "column_name"], "left").groupBy("patient_id", "column_name", "new_value")
               .agg(F.sum("lines").alias("n_lines"), F.coalesce(F.sum(changed), F.lit(0)).alias("n_changed")).withColumn("rule", F.lit("correction")))
    rules = excluded.select(*AUDIT_COLUMNS).unionByName(applied.select(*AUDIT_COLUMNS))
    return rules.withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long"))
