"""Participant flow, screened joint model and two-group models against the reports they build on."""

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import groups, models
from cohortlab.plans.cohort import Cohort
from tests.frames import data_dir


def test_joint_model_keeps_what_the_screen_lets_pass(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = models.screened_joint_rate_model(spark, folder, root=str(tmp_path)).collect()
    kept = {r["term"] for r in rows if r["kept"]} - {"(Intercept)"}
    for r in rows:
        if r["term"] in ("(Intercept)", *models.SCREEN_FORCED):
            assert r["kept"] and r["screen_p"] is None
        else:
            assert r["kept"] == (r["screen_p"] is not None and r["screen_p"] <= models.SCREEN_LIMIT)
        assert r["kept"] or (r["level"], r["estimate"], r["p_value"]) == (None, None, None)
    assert {r["term"] for r in rows} - {"(Intercept)"} == {*models.SUBJECT_TERMS, *models.SCREENED_VISIT_TERMS}
    alone = {r["covariate"]: r["p_value"] for r in models.mixed_model_screen(spark, folder).collect() if r["level"] is None}
    screened = {r["term"]: r["screen_p"] for r in rows}
    assert screened["mean_age_unit"] == pytest.approx(alone["mean_age_unit"], rel=1e-6)
    everything = models.screened_joint_rate_model(spark, folder, limit=1.0, root=str(tmp_path / "all")).collect()
    assert all(r["kept"] for r in everything) and kept < {r["term"] for r in everything}


def test_middle_group_has_no_part_in_the_comparison_of_extremes(spark):
    folder = data_dir("sf0.001")
    cohort = Cohort.shared(spark, folder)
    rows = {(r["outcome"], r["tertile_group"]): r for r in models.tertile_extremes_mixed_comparison(spark, folder).collect()}
    assert {g for _, g in rows} == {"Group 1", "Group 3"} and len(rows) == 2 * len(models.TERTILE_OUTCOMES)
    of = groups.subject_rate_tertiles(spark, folder).select("patient_id", "tertile_group")
    frame = cohort.model_frame.join(of, "patient_id").where("tertile_group IN ('Group 1', 'Group 3')")
    sizes = {r["tertile_group"]: r["n"] for r in frame.groupBy("tertile_group").agg(F.count("gap_days").alias("n")).collect()}
    assert {g: rows["gap_days", g]["n"] for g in sizes} == sizes
    assert rows["gap_days", "Group 1"]["label"] == "difference between procedure times"


def test_a_measure_of_one_group_alone_has_its_count(spark):
    cohort = Cohort.shared(spark, data_dir("sf0.001"))
    frame = spark.createDataFrame([(1, "No", 2.0), (1, "No", 3.0), (2, "Yes", None), (None, "Yes", 1.0)],
                                  "patient_id long, rbc_antibodies string, gap_days double")
    found = models.two_group_models(cohort, frame, ("gap_days",), "rbc_antibodies", ("No", "Yes")).collect()
    assert [tuple(r) for r in found] == [("gap_days", "No", "difference between procedure times", 2, None, None, None)]
