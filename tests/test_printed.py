"""Printed regression tables on hand-worked numbers and on the smallest tables."""

import os

import pytest

from cohortlab.plans import models
from cohortlab.plans.printed import printed_number, printed_p_value, report_regression_tables
from tests.frames import data_dir


@pytest.mark.parametrize("value, text", [
    (0.125, "0.12"), (0.375, "0.38"), (-0.001, "0.00"), (-0.99, "-0.99"), (0.996, "1.0"), (2.25, "2.2"), (9.96, "10"),
    (-12.5, "-12"), (1234.0, "1234"), (None, None), (float("nan"), None)])
def test_numbers_have_fewer_decimals_the_larger_they_are(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(printed_number("x")).first()[0] == text


@pytest.mark.parametrize("value, text", [
    (0.95, ">0.9"), (0.9, "0.9"), (0.34, "0.3"), (0.16, "0.2"), (0.14, "0.14"), (0.096, "0.10"), (0.04, "0.040"),
    (0.001, "0.001"), (0.0009, "<0.001"), (None, None)])
def test_p_values_have_more_decimals_the_smaller_they_are(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(printed_p_value("x")).first()[0] == text


def test_report_has_a_heading_and_a_baseline_for_each_text_covariate(spark):
    report = report_regression_tables(spark, data_dir("sf0.001"))
    # headings and lines read one stored table of coefficients
    assert len({os.path.dirname(f) for f in report.inputFiles()}) == 1
    rows = report.collect()
    for series in ("percent", "absolute"):
        tables = {t: sorted((r for r in rows if (r["series"], r["table_name"]) == (series, t)), key=lambda r: r["line"])
                  for t in ("antibody", "genotype", "adjusted")}
        assert all([r["line"] for r in t] == list(range(1, len(t) + 1)) for t in tables.values())
        assert [tuple(r)[3:4] + tuple(r)[5:] for r in tables["antibody"][:2]] == [
            ("rbc_antibodies_new", None, None, None), ("Group 1", "—", "—", None)]
        assert tables["antibody"][0]["n"] > 0 and all(r["n"] is None for r in [*tables["antibody"][1:], *tables["adjusted"]])
        labels = [r["label"] for r in tables["adjusted"]]
        assert [x for x in labels if x in models.ADJUSTED_TERMS] == list(models.ADJUSTED_TERMS)
        assert all(labels[labels.index(c) + 1] == base for c, base in models.ADJUSTED_BASELINES.items())
