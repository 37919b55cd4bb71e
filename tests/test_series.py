"""Visit numbering, neighbours, fill-down and Spearman against pandas brute force."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.common import crowded_keys, join_dealt
from cohortlab.operators.correlation import spearman_matrix, spearman_test
from cohortlab.operators.sequence import attach_neighbours, fill_down, linked_series, number_within


def _visits(spark):
    d = datetime.date
    rows = [  # (patient, day, workbook, line); one patient has repeated days and a null day
        (1, d(2020, 1, 5), "w1", 10), (1, d(2020, 1, 5), "w1", 3), (1, d(2020, 1, 1), "w2", 1),
        (1, None, "w1", 7), (1, d(2020, 2, 1), "w0", 2), (2, d(2019, 5, 5), "w1", 1),
        (None, d(2020, 1, 1), "w1", 11), (None, d(2020, 1, 1), "w1", 12),
    ]
    return spark.createDataFrame(rows, "pid int, day date, wb string, line long")


def test_number_within_matches_row_number(spark):
    df = _visits(spark)
    got = number_within(df, "pid", F.col("day"), ["wb"], "line", out="n", block=2).toPandas()
    pdf = df.toPandas()
    pdf["_d"] = pdf["day"].map(lambda v: (v is None, v or datetime.date.min))
    pdf = pdf.sort_values(["_d", "wb", "line"])
    pdf["n"] = pdf.groupby(pdf["pid"].fillna(-1)).cumcount() + 1
    merged = got.merge(pdf[["wb", "line", "n"]], on=["wb", "line"], suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["n"] == merged["n_want"]).all()


def test_rows_are_numbered_where_their_offsets_are_joined(spark):
    """Whole rows move once: no shuffle lies between the join of the offsets and the window."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = number_within(_visits(spark), "pid", F.col("day"), ["wb"], "line", out="n")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    window, _, _ = plan.partition("SortMergeJoin")
    assert "Window" in window and "Exchange" not in window


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_linked_series_goes_on_across_ranges_and_batches(spark, batch_rows):
    rng = np.random.default_rng(3)
    pid = rng.choice([1, 2, 3, 4, 5, None], 300, p=[0.02, 0.6, 0.1, 0.1, 0.1, 0.08])
    rows = [(None if p is None else int(p), int(day), line) for line, (p, day) in enumerate(zip(pid, rng.integers(0, 20, 300)))]
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16",
              "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        df = spark.createDataFrame(rows, "pid long, day int, line long")
        got = linked_series(df, "pid", ["day", "line"], "n", previous={"line": "prev"}, following={"line": "next", "day": "next_day"}).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    groups = {}
    for row in sorted(rows, key=lambda r: r[1:]):
        groups.setdefault(row[0], []).append(row)
    want = set()
    for group in groups.values():
        for i, (p, day, line) in enumerate(group):
            after = group[i + 1] if i + 1 < len(group) else (None, None, None)
            want.add((p, day, line, i + 1, group[i - 1][2] if i else None, after[2], after[1]))
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_visits_are_shuffled_once_as_whole_rows(spark):
    """The series needs no join of whole rows with whole rows, however large the tables are."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = linked_series(_visits(spark), "pid", ["day", "wb", "line"], "n", previous={"line": "prev"}, following={"line": "next"})
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_crowded_key_are_dealt_and_joined_like_others(spark, how):
    left = spark.range(60).selectExpr("IF(id < 40, 1, IF(id < 50, NULL, id)) AS k", "id AS row")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (55, "d"), (99, "e")], "k long, name string")
    crowded = crowded_keys(left, "k", most=6)
    assert {tuple(r) for r in crowded.collect()} == {(1, 7), (None, 2)}
    got = sorted(join_dealt(left, right, "k", crowded, how).select("row", "name").collect())
    want = [(i, name) for i in range(40) for name in "ab"] + [(i, "c") for i in range(40, 50)]
    want += [(i, "d" if i == 55 else None) for i in range(50, 60) if i == 55 or how == "left"]
    assert [tuple(r) for r in got] == want


def test_neighbours_follow_numbering(spark):
    df = number_within(_visits(spark), "pid", F.col("day"), ["wb"], "line", out="n")
    got = attach_neighbours(df, "pid", "n", previous={"line": "prev_line"},
                            following={"line": "next_line"}).toPandas()
    for rec in got.itertuples():
        same = got[(got["pid"].fillna(-1) == (-1 if pd.isna(rec.pid) else rec.pid))]
        prev = same[same["n"] == rec.n - 1]["line"].tolist()
        nxt = same[same["n"] == rec.n + 1]["line"].tolist()
        assert (prev[0] if prev else None) == (None if pd.isna(rec.prev_line) else rec.prev_line)
        assert (nxt[0] if nxt else None) == (None if pd.isna(rec.next_line) else rec.next_line)


def test_fill_down_matches_ffill(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 5, None, None, 7, None, None, None, 9, None])]
    rows += [("b", i, v) for i, v in enumerate([None, None, 3, None])]
    df = spark.createDataFrame(rows, "src string, line long, pid int")
    got = fill_down(df, "src", "line", "pid", out="filled", block=3).toPandas().sort_values(["src", "line"])
    pdf = pd.DataFrame(rows, columns=["src", "line", "pid"])
    want = pdf.groupby("src")["pid"].ffill()
    assert got["filled"].fillna(-1).tolist() == want.fillna(-1).tolist()


def test_spearman_matrix_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"x": rng.integers(0, 10, 50).astype(float), "y": rng.normal(size=50),
                        "z": rng.integers(0, 3, 50).astype(float)})
    pdf.loc[[4, 9], "y"] = np.nan
    df = spark.createDataFrame(pdf).selectExpr("x", "nanvl(y, null) AS y", "z")
    got = spearman_matrix(df, ["x", "y", "z"]).toPandas()
    want = pdf.dropna().corr(method="spearman")
    assert set(got["n_rows"]) == {48}
    for rec in got.itertuples():
        assert rec.rho == pytest.approx(want.loc[rec.var1, rec.var2])


def test_spearman_test_per_group(spark):
    pdf = pd.DataFrame({"k": ["a"] * 6 + ["b"] * 5, "x": [1, 2, 3, 4, 5, 6, 1, 2, 2, 3, 9],
                        "y": [2, 1, 4, 3, 6, 5, 5, 4, 4, 1, 0]})
    got = spearman_test(spark.createDataFrame(pdf), "x", "y", by=["k"]).toPandas().set_index("k")
    for k, part in pdf.groupby("k"):
        rho = part["x"].rank().corr(part["y"].rank())
        assert got.loc[k, "rho"] == pytest.approx(rho)
        assert got.loc[k, "n_pairs"] == len(part)
