"""Rules of the reports on hand-worked rows and on small tables."""

import math
import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.columns import parse_number, parse_ymd_date
from cohortlab.functions.distributions import chi2_sf, t_two_sided_p
from cohortlab.plans import groups, models
from cohortlab.plans.cohort import Cohort
from cohortlab.sources.workspace import write_table
from cohortlab.streaming.visit_stream import visit_rates_stream
from tests.frames import data_dir


@pytest.mark.parametrize("t", [0.0, 0.01, 0.7, 3.0, 40.0])
def test_t_tail_has_its_closed_forms(t):
    assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-11)
    assert t_two_sided_p(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)
    if t < 10:
        assert t_two_sided_p(t, 1e9) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-6)


@pytest.mark.parametrize("x", [0.001, 1.0, 9.5, 300.0])
def test_chi_square_tail_has_its_closed_forms(x):
    y = x / 2
    assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(y)), rel=1e-12)
    assert chi2_sf(x, 2) == pytest.approx(math.exp(-y), rel=1e-12)
    assert chi2_sf(x, 3) == pytest.approx(math.erfc(math.sqrt(y)) + 2 * math.sqrt(y / math.pi) * math.exp(-y), rel=1e-12)
    assert chi2_sf(x, 6) == pytest.approx(math.exp(-y) * (1 + y + y * y / 2), rel=1e-12)


def test_chi_square_tail_of_many_degrees_of_freedom():
    assert chi2_sf(1e6, 1_000_000) == pytest.approx(0.5, abs=1e-3)


def test_numbers_and_dates_before_a_line_break_are_no_values(spark):
    df = spark.createDataFrame([(" 9.4 ", "2020-01-02"), ("9.4\n", "2020-01-02\n")], "n string, d string")
    assert [r[0] for r in df.select(parse_number("n")).collect()] == [9.4, None]
    assert [str(r[0]) for r in df.select(parse_ymd_date("d")).collect()] == ["2020-01-02", "None"]


def test_partitioned_tables_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x long, p string"), path, partition_by=["p"])
    assert write_table(spark.createDataFrame([(3, "a")], "x long, p string"), path, partition_by=["p"]).count() == 1


def copy_tables(source, target):
    """Copies that can be changed, also where the originals are read-only."""
    os.makedirs(target)
    for name in os.listdir(source):
        shutil.copyfile(os.path.join(source, name), os.path.join(target, name))


def quantile(values, p):
    at = (len(values) - 1) * p
    low = int(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def test_the_screen_keeps_covariates_without_values(spark):
    whole = Cohort(spark, data_dir("sf0.001"))
    empty = {"received_a_c_trait_unit": "string", "gap_days": "double"}
    frame = whole.model_frame.withColumns({c: F.lit(None).cast(kind) for c, kind in empty.items()})
    rows = models.mixed_screen(SimpleNamespace(spark=spark, model_frame=frame), "delta_hba", ("pre_a_percent",)).collect()
    assert all([tuple(r)[1:] for r in rows if r["covariate"] == c] == [(None, 0, None, None, None, None)] for c in empty)
    assert [r["estimate"] is not None for r in rows if r["covariate"] == "pre_a_percent"] == [True]
