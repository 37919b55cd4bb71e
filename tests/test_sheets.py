"""Typed sheets, reconciled coding sheets and rule tables, against plain readings of the raw rows."""

import os
import re

import pytest

from cohortlab.plans import sheets
from cohortlab.plans.subject_rules import audited_subject_rules
from cohortlab.sources.tables import PROCEDURE_LAB_TEXT
from tests.frames import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_cell_of_the_exchange_sheet_is_kept(spark, scale, tmp_path):
    raw = {(r["workbook"], r["sheet_row"]): r for r in spark.read.parquet(os.path.join(data_dir(scale), "procedures.parquet")).collect()}
    typed = sheets.typed_exchange_sheet(spark, data_dir(scale), str(tmp_path))
    rows, rejected = typed.collect(), 0
    assert len(rows) == len(raw) and typed.columns[:3] == ["workbook", "sheet_row", "patient_id"] and typed.columns[-1] == "rejects"
    for r in rows:
        line, rejects = raw[r["workbook"], r["sheet_row"]], {c: v for c, v in r["rejects"]}
        assert list(rejects) == sorted(rejects)
        rejected += len(rejects)
        for c in typed.columns[:-1]:
            if c not in PROCEDURE_LAB_TEXT:
                assert str(r[c]) == str(line[c])
            elif line[c] is not None and re.fullmatch(r"[+-]?\d+(\.\d+)?", line[c].strip(" ")):
                assert r[c] == float(line[c]) and c not in rejects
            else:
                assert r[c] is None and rejects.get(c) == line[c]
    assert spark.read.parquet(str(tmp_path / "typed_exchange_sheet_rejects")).count() == rejected > 0


def test_rule_tables_change_the_subjects(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a", "x"), (1, "a", None), (2, "b", "x"), (3, None, "y"), (None, "c", "z")], "patient_1 long, sex string, flag string")
    exclusions = spark.createDataFrame([(2,), (2,), (9,)], "patient_id long")
    corrections = spark.createDataFrame([(1, "flag", "x"), (2, "sex", "q"), (3, "sex", None), (3, "flag", None), (8, "sex", "a")],
                                        "patient_id long, column_name string, new_value string")
    audit = audited_subject_rules(lines, exclusions, corrections, str(tmp_path / "after"))
    assert set(map(tuple, audit.collect())) == {
        ("exclusion", 2, None, None, 1, None), ("exclusion", 9, None, None, 0, None), ("correction", 1, "flag", "x", 2, 1),
        ("correction", 2, "sex", "q", 0, 0), ("correction", 3, "sex", None, 1, 0), ("correction", 3, "flag", None, 1, 1), ("correction", 8, "sex", "a", 0, 0)}
    after = sorted(map(str, spark.read.parquet(str(tmp_path / "after")).collect()))
    assert after == sorted(map(str, spark.createDataFrame([(1, "a", "x")] * 2 + [(3, None, None), (None, "c", "z")], lines.schema).collect()))
