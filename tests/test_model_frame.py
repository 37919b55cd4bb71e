"""The table that all visit models read: its rows, and how often its visits are shuffled."""

import datetime

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import cohort as plans

DAY = datetime.date(2020, 1, 1)


@pytest.fixture
def cohort(spark, tmp_path):
    """Made-up visits: patient 1 has 40 on 20 days and is dealt to three tasks, patients 2 and 3 have two each."""
    found = plans.Cohort(spark, str(tmp_path))
    days = [(1, i % 20) for i in range(40)] + [(p, i) for p in (2, 3) for i in range(2)]
    visits = spark.createDataFrame([("book", line, p, DAY + datetime.timedelta(day)) for line, (p, day) in enumerate(days)],
                                   "workbook string, sheet_row long, patient_id long, date_of_rce date")
    derived = {"mean_age_unit", "class_age_unit", "received_a_c_trait_unit", *visits.columns}
    numbers = {c: F.col("sheet_row").cast("double") for c in (*plans.MODEL_COLUMNS, "pre_rce_hb_c_percent", "post_rce_hb_c_percent") if c not in derived}
    ages = [(p, DAY + datetime.timedelta(day), 100.0 * p + day) for p in (1, 2) for day in range(1, 20)]
    subjects = spark.createDataFrame([(1,), (2,), (2,)], "patient_1 long").withColumns({c: F.col("patient_1").cast("string") for c in plans.SUBJECT_COVARIATES})
    # takes the place of tables that are otherwise read from the folder
    vars(found).update(visits=visits.withColumns(numbers), subjects=subjects,
                       unit_age_per_visit_day=spark.createDataFrame(ages, "_pid long, _day date, mean_age_unit double"),
                       crowded_patients=spark.createDataFrame([(1, 3)], "patient_id long, _parts long"))
    return found


def test_visits_get_the_unit_age_of_their_day_and_every_subject_line(cohort):
    rows = cohort.model_frame.select("patient_id", "mean_age_unit", "sex_3").collect()
    of = lambda p: sorted((r["mean_age_unit"] or 0, r["sex_3"]) for r in rows if r["patient_id"] == p)
    assert of(1) == sorted((100.0 + day if day else 0, "1") for day in range(20) for _ in range(2))
    assert of(2) == [(0, "2"), (0, "2"), (201.0, "2"), (201.0, "2")]
    assert of(3) == [(0, None), (0, None)]


def test_visits_are_shuffled_once(spark, cohort, monkeypatch, capsys):
    monkeypatch.setattr(plans, "cut_lineage", lambda df: df)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cohort.model_frame.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in step and "sheet_row" in step for step in steps) == 1


def test_no_single_task_counts_the_visits_of_all_patients(cohort, monkeypatch, capsys):
    del vars(cohort)["crowded_patients"]
    monkeypatch.setattr(plans, "cut_lineage", lambda df: df)
    cohort.crowded_patients.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Coalesce" not in plan
