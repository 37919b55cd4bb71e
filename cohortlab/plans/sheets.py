"""Whole sheets brought into shape without losing a cell or a line, and compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import parse_number
from cohortlab.operators.common import join_on_keys
from cohortlab.plans.cohort import Cohort
from cohortlab.sources.tables import PROCEDURE_LAB_TEXT
from cohortlab.sources.workspace import output_path, write_table

SHEET_LINE = ("workbook", "sheet_row")


def typed_columns(sheet: DataFrame, measurements: tuple[str, ...]) -> DataFrame:
    """Text columns as numbers, with `rejects`, the cells among them that are no number.

    A cell was null, is a number now, or stands in `rejects` as (column_name,
    raw_value) with its text untouched, so the raw sheet can be rebuilt up to
    the spelling of its numbers. Other columns and the number of lines stay.
    """
    cells = F.array(*[F.when(F.col(c).isNotNull() & parse_number(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                      for c in sorted(measurements)])
    rejects = F.filter(cells, lambda cell: cell.isNotNull())
    return sheet.withColumns({"rejects": rejects, **{c: parse_number(c) for c in measurements}})


def typed_exchange_sheet(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The exchange sheet with its fifteen measurements as numbers; every cell that is none is kept beside them.

    The rejected cells are also written as a table of their own, one row per
    cell, for those who correct the sheet.
    """
    raw = Cohort.shared(spark, folder).read("procedures")
    columns = [*SHEET_LINE, *(c for c in raw.columns if c not in SHEET_LINE)]
    sheet = write_table(typed_columns(raw.select(*columns), PROCEDURE_LAB_TEXT), output_path(spark, "typed_exchange_sheet", folder, root))
    write_table(sheet.select(*SHEET_LINE, F.inline("rejects")), output_path(spark, "typed_exchange_sheet_rejects", folder, root))
    return sheet


def coding_sheet_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Patient days that only one of the two coding sheets has, with what that sheet says of them.

    A null patient or date equals a null in the other sheet. `exchange_lines`
    counts the exchange-sheet lines of that patient and day: without one, the day
    itself may be a typing error.
    """
    cohort = Cohort.shared(spark, folder)
    day = ["patient_id", "data_of_rce"]
    ed, admission = (cohort.codes_per_visit_day(sheet).select(*day, F.struct("n_lines", "n_codes").alias(sheet)) for sheet in ("ed", "admission"))
    alone = join_on_keys(ed, admission, day, how="full").where(F.col("ed").isNull() | F.col("admission").isNull())
    exchanges = (cohort.read("procedures").where(F.col("patient_id").isNotNull() & F.col("date_of_rce").isNotNull())
                 .groupBy("patient_id", F.to_date("date_of_rce").alias("data_of_rce")).agg(F.count(F.lit(1)).alias("exchange_lines")))
    found = F.coalesce("ed", "admission")
    return alone.join(exchanges, day, "left").select(
        *day, F.when(F.col("ed").isNotNull(), "ed").otherwise("admission").alias("only_in"), found["n_lines"].alias("n_lines"),
        found["n_codes"].alias("n_codes"), F.coalesce("exchange_lines", F.lit(0)).cast("long").alias("exchange_lines"))
