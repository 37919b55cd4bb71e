"""Random-intercept models against a dense fit that builds every covariance matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.mixed import ModelSpec, fit_random_intercept, together_by_subject

LEVELS = ["low", "mid", "high"]


def visits(seed=3, subjects=60):
    """Made-up visits: one subject holds a third of them, some values are missing."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(subjects):
        effect = rng.normal(0, 2)
        for _ in range(90 if s == 0 else rng.integers(1, 6)):
            x, level = rng.normal(170, 10), LEVELS[rng.integers(3)]
            y = 5 + 0.3 * (x - 170) + {"low": 0, "mid": 1, "high": -2}[level] + effect + rng.normal()
            rows.append((s if rng.random() > 0.02 else None, x if rng.random() > 0.05 else None, level if rng.random() > 0.05 else None, y, x - y))
    return pd.DataFrame(rows, columns=["subject", "x", "level", "y", "z"])


def frame(spark, rows):
    rows = rows.astype({"subject": "Int64"}).astype(object)
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in rows.itertuples(index=False)]
    return spark.createDataFrame(rows, "subject long, x double, level string, y double, z double").repartition(4)


def dense_fit(rows, y, numbers, levels):
    """REML by the full covariance matrix V = I + ratio of every subject's rows, on a fine search of the ratio."""
    rows = rows.dropna(subset=["subject", y, *numbers, *(["level"] if levels else [])])
    X = np.column_stack([np.ones(len(rows)), *(rows[c] for c in numbers), *((rows.level == v).astype(float) for v in levels), rows[y]])
    parts = [X[rows.subject == s] for s in rows.subject.unique()]
    n, p = len(X), X.shape[1] - 1

    def fit(ratio):
        blocks = [np.eye(len(z)) + ratio for z in parts]
        M = sum(z.T @ np.linalg.inv(V) @ z for z, V in zip(parts, blocks))
        A, beta = M[:p, :p], np.linalg.solve(M[:p, :p], M[:p, p])
        rss = M[p, p] - M[p, :p] @ beta
        determinants = sum(np.linalg.slogdet(V)[1] for V in blocks)
        return (n - p) * np.log(rss) + determinants + np.linalg.slogdet(A)[1], beta, rss / (n - p), A

    low, high = 0.0, 30.0
    for _ in range(60):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if fit(a)[0] < fit(b)[0] else (a, high)
    _, beta, variance, A = fit(low)
    return n, beta, np.sqrt(variance * np.diag(np.linalg.inv(A))), variance, low * variance


@pytest.fixture(scope="module")
def fitted(spark):
    rows = visits()
    df = frame(spark, rows)
    specs = [ModelSpec("joint", df, "y", "subject", ["x"], {"level": "low"}, order=["level", "x"]), ModelSpec("number", df, "y", "subject", ["x"]),
             ModelSpec("levels", df, "z", "subject", [], {"level": None}), ModelSpec("swapped", df, "x", "subject", ["y"])]
    return rows, fit_random_intercept(spark, specs).toPandas()


@pytest.mark.parametrize("model,y,numbers,levels", [("joint", "y", ["x"], ["high", "mid"]), ("number", "y", ["x"], []),
                                                    ("levels", "z", [], ["low", "mid"]), ("swapped", "x", ["y"], [])])
def test_models_on_one_frame_equal_dense_fits(fitted, model, y, numbers, levels):
    rows, found = fitted
    n, beta, errors, residual, subject = dense_fit(rows, y, numbers, levels)
    found = found[(found.model == model)]
    assert found.n.eq(n).all() and np.allclose(found.residual_variance, residual, rtol=1e-4) and np.allclose(found.subject_variance, subject, rtol=1e-3)
    names = [("(Intercept)", None), *((c, None) for c in numbers), *(("level", v) for v in levels)]
    for (term, level), estimate, error in zip(names, beta, errors):
        row = found[(found.term == term) & (found.level.isna() if level is None else found.level == level)].iloc[0]
        assert np.isclose(row.estimate, estimate, rtol=1e-4, atol=1e-6) and np.isclose(row.std_error, error, rtol=1e-4)
        assert 1 < row.df < n and 0 <= row.p_value <= 1 and row.ci_low < row.estimate < row.ci_high
        if level:
            assert np.isclose(row.emmean, beta[0] + estimate, rtol=1e-4, atol=1e-6) and row.n_level > 0


def test_terms_come_in_formula_order_with_an_empty_baseline(fitted):
    joint = fitted[1][fitted[1].model == "joint"].sort_values("term_index")
    assert list(zip(joint.term, joint.level.fillna(""))) == [("(Intercept)", ""), ("level", "low"), ("level", "high"), ("level", "mid"), ("x", "")]
    baseline = joint.iloc[1]
    assert pd.isna(baseline.estimate) and baseline.emmean == joint.iloc[0].estimate and baseline.n_level > 0


def test_a_factor_of_many_levels(spark):
    df = spark.range(6000).select((F.col("id") % 500).alias("subject"), F.format_string("level %04d", F.col("id") * 7 % 601).alias("level"),
                                  (F.col("id") * 7 % 601 + F.sin(F.col("id") * 1.7)).alias("y"))
    found = fit_random_intercept(spark, [ModelSpec("many", df, "y", "subject", [], {"level": None})]).toPandas()
    effects = found[found.term == "level"].dropna(subset=["estimate"])
    assert len(effects) == 600 and np.abs(effects.estimate - np.arange(1, 601)).max() < 1.5


def test_models_without_rows_and_absent_baselines(spark):
    df = frame(spark, visits())
    assert fit_random_intercept(spark, [ModelSpec("none", df.where("false"), "y", "subject", ["x"])]).count() == 0
    with pytest.raises(Exception, match="baseline 'other' of level is absent"):
        fit_random_intercept(spark, [ModelSpec("odd", df, "y", "subject", [], {"level": "other"})]).collect()


def test_rows_of_a_subject_come_to_one_task(spark):
    rows = spark.range(6000).select((F.col("id") % 500).alias("subject"), F.col("id").cast("double").alias("x")).repartition(7)
    # so few rows would otherwise be put into a single task
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = together_by_subject(rows, "subject").select("subject", "x", F.spark_partition_id().alias("task")).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(placed["x"]) == list(range(6000)) and placed["task"].nunique() > 1
    # only the subject at a cut may lie in two tasks
    assert len(placed[["subject", "task"]].drop_duplicates()) < 500 + placed["task"].nunique()


def test_frames_kept_together_and_others_give_the_same_fit(spark):
    df = frame(spark, visits())
    fits = [fit_random_intercept(spark, [ModelSpec("m", df, "y", "subject", ["x"], {"level": "low"}, together=t)]).toPandas() for t in (True, False)]
    for column in ("estimate", "std_error", "subject_variance"):
        assert np.allclose(fits[0][column].astype(float), fits[1][column].astype(float), rtol=1e-5, equal_nan=True)
