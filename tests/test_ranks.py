"""Exact ranks and quantiles against pandas and numpy on small built rows.

The rows include nulls, ties, a group holding most of the rows (so the
bucketed ranking splits it) and a group with a single value.
"""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators.ranks import attach_midranks_many, exact_quantiles, midranks, value_positions


def _rows():
    rng = np.random.default_rng(7)
    big = rng.integers(0, 40, size=600).astype(float)
    small = np.array([3.0, 3.0, 1.0, 8.5, np.nan])
    values = np.concatenate([big, small, [5.0], [np.nan, np.nan]])
    groups = ["hot"] * len(big) + ["b"] * len(small) + ["single"] + ["empty"] * 2
    return pd.DataFrame({"g": groups, "v": values})


@pytest.fixture(scope="module")
def rows(spark):
    pdf = _rows()
    return pdf, spark.createDataFrame(pdf.astype({"v": "float64"})).selectExpr("g", "nanvl(v, null) AS v")


@pytest.mark.parametrize("qtype,method", [(7, "linear"), (2, "averaged_inverted_cdf")])
def test_exact_quantiles_match_numpy(rows, qtype, method):
    pdf, df = rows
    probs = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    got = exact_quantiles(df, ["g"], "v", probs, qtype=qtype, buckets=4).toPandas().set_index("g")
    expected_groups = pdf.dropna().groupby("g")
    assert sorted(got.index) == sorted(expected_groups.groups)
    for g, part in expected_groups:
        assert got.loc[g, "n"] == len(part)
        for name, p in probs.items():
            want = np.quantile(part["v"].to_numpy(), p, method=method)
            assert got.loc[g, name] == pytest.approx(want, rel=1e-12), (g, name)


def test_whole_table_quantiles(rows):
    pdf, df = rows
    got = exact_quantiles(df, [], "v", {"cut": 1 / 3}, buckets=8).collect()[0]
    assert got["cut"] == pytest.approx(np.quantile(pdf["v"].dropna(), 1 / 3))


def test_midranks_match_pandas(rows):
    pdf, df = rows
    got = midranks(df, ["g"], "v", buckets=4).toPandas().rename(columns={"_v": "v", "_rank": "rank"})
    clean = pdf.dropna().copy()
    clean["rank"] = clean.groupby("g")["v"].rank(method="average")
    want = clean.drop_duplicates(["g", "v"]).set_index(["g", "v"])["rank"]
    assert len(got) == len(want)
    for rec in got.itertuples():
        assert rec.rank == pytest.approx(want[(rec.g, rec.v)])


def test_positions_count_rows_below(rows):
    pdf, df = rows
    got = value_positions(df, ["g"], "v", buckets=3).toPandas().rename(
        columns={"_v": "v", "_cnt": "cnt", "_before": "before"})
    clean = pdf.dropna()
    for rec in got.itertuples():
        part = clean[clean["g"] == rec.g]["v"]
        assert rec.before == int((part < rec.v).sum())
        assert rec.cnt == int((part == rec.v).sum())


def test_attach_midranks_many(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, 2.0, None, 5.0, 0.5], "b": [3, 3, 3, 1, 2, 9]})
    df = spark.createDataFrame(pdf).selectExpr("nanvl(a, null) AS a", "b")
    got = attach_midranks_many(df, [], ["a", "b"], ["ra", "rb"]).toPandas()
    want = pdf.assign(ra=pdf["a"].rank(method="average"), rb=pdf["b"].rank(method="average"))
    key = lambda f: f.sort_values(["b", "a"], na_position="last").reset_index(drop=True)
    g, w = key(got), key(want)
    assert g["ra"].isna().tolist() == w["ra"].isna().tolist()
    assert np.allclose(g["ra"].fillna(-1), w["ra"].fillna(-1))
    assert np.allclose(g["rb"], w["rb"])
