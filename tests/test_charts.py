"""Binned scatter plots and compared visit categories against the rows they count."""

import numpy as np
import pytest

from cohortlab.plans import charts, descriptive, groups
from cohortlab.plans.cohort import Cohort
from tests.frames import data_dir


def test_cells_count_every_point_once(spark):
    rng = np.random.default_rng(6)
    points = [("a", "p" if i % 3 else None, float(x), float(3 * x + e)) for i, (x, e) in enumerate(rng.normal(size=(3000, 2)))]
    points += [("flat", None, 2.0, float(i)) for i in range(11)] + [("a", None, None, 1.0), ("a", None, 1.0, None)]
    df = spark.createDataFrame(points, "chart string, facet string, x double, y double")
    cells = charts.binned_points(df, cells=10).toPandas()
    known = [(c, f, x, y) for c, f, x, y in points if x is not None and y is not None]
    a = np.array([(x, y) for c, _, x, y in known if c == "a"])
    low, high = a.min(0), a.max(0)
    at = np.minimum(np.floor(10 * (a - low) / (high - low) + 1e-9), 9)
    found = cells[cells.chart == "a"]
    assert found.groupby(["x_cell", "y_cell"]).n.sum().to_dict() == {tuple(map(int, k)): int(n) for k, n in zip(*np.unique(at, axis=0, return_counts=True))}
    assert found[found.facet.isna()].n.sum() == sum(c == "a" and f is None for c, f, *_ in known)
    assert np.allclose(found.trend, np.polyval(np.polyfit(*a.T, 1), found.x_mid)) and np.allclose(found.x_mid, low[0] + (found.x_cell + 0.5) * (high - low)[0] / 10)
    flat = cells[cells.chart == "flat"]
    assert flat.x_cell.eq(0).all() and flat.x_mid.eq(2.0).all() and flat.trend.isna().all() and flat.n.sum() == 11 and len(flat) == 10


def test_report_charts_are_bounded_and_complete(spark):
    cells = charts.report_scatter_plots(spark, data_dir("sf0.001")).toPandas()
    assert set(cells.chart) == {"nomogram", "target hct", "ed percent", "admission percent", "ed absolute", "admission absolute"}
    assert cells[["x_cell", "y_cell"]].max().max() <= 49 and not cells.duplicated(["chart", "facet", "x_cell", "y_cell"]).any()
    points = descriptive.nomogram_facet_points(spark, data_dir("sf0.001")).toPandas()
    assert cells[cells.chart == "nomogram"].n.sum() == points.n.sum() and cells[cells.chart == "nomogram"].trend.isna().all()
    assert cells[cells.chart != "nomogram"].trend.notna().all()


def test_visit_categories_with_a_test_for_each(spark):
    rows = groups.tertile_visit_categories(spark, data_dir("sf0.001")).toPandas()
    assert set(rows.variable) == set(groups.VISIT_CATEGORIES) and (rows.groupby(["variable", "level"]).tertile_group.nunique() == 3).all()
    cohort = Cohort.shared(spark, data_dir("sf0.001"))
    labels = {r["patient_id"]: r["tertile_group"] for r in groups.rate_tertiles(cohort).collect()}
    visits = cohort.visit_features.toPandas()
    visits["tertile_group"] = visits.patient_id.map(labels)
    for (variable, level, group), n in rows.set_index(["variable", "level", "tertile_group"]).n.items():
        assert n == ((visits[variable] == level) & (visits.tertile_group == group)).sum()
    assert np.allclose(rows.groupby(["variable", "tertile_group"]).pct.sum(), 100)
    assert rows.groupby("variable")[["test", "p_value", "p_extremes"]].nunique().eq(1).all().all() and rows.p_value.between(0, 1).all()
    tests = rows.groupby("variable").test.first()
    assert tests["class_age_unit"] == groups.RESAMPLED and tests["received_a_c_trait_unit"] in ("chi-square", "fisher")
    again = groups.tertile_visit_categories(spark, data_dir("sf0.001")).toPandas()
    key = ["variable", "level", "tertile_group"]
    assert rows.sort_values(key).p_value.tolist() == again.sort_values(key).p_value.tolist()


def test_variables_that_cannot_be_compared_have_no_test(spark):
    cells = spark.createDataFrame([("one level", "Group 1", "a", 4), ("one level", "Group 3", "a", 9), ("few", "Group 1", "a", 3), ("few", "Group 3", "b", 3),
                                   ("many", "Group 1", "a", 30), ("many", "Group 3", "a", 10), ("many", "Group 1", "b", 10), ("many", "Group 3", "b", 30)],
                                  "variable string, _row string, _col string, _o long")
    found = {r["variable"]: (r["test"], r["p_value"]) for r in groups.categorical_tests(cells, {}).collect()}
    assert found["few"] == ("fisher", pytest.approx(0.1)) and found["many"][0] == "chi-square" and set(found) == {"few", "many"}
    assert groups.categorical_tests(cells, {"few": groups.RESAMPLED}).where("variable = 'few'").first()["p_value"] == pytest.approx(0.1, abs=0.03)
