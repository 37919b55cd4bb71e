"""The report as one set of tables from one state of the input."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.common import distinct_with_null
from cohortlab.plans import descriptive, report
from cohortlab.sources.releases import published_table
from cohortlab.streaming.visit_stream import visit_rates_stream
from tests.frames import data_dir
from tests.test_rules import copy_tables

FEW = {"ed_code_frequencies": descriptive.ed_code_frequencies, "nomogram_facet_points": descriptive.nomogram_facet_points}


def test_all_tables_are_written_and_counted(spark, tmp_path):
    counts = {r["table_name"]: r["rows"] for r in report.report_build(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    assert list(counts) == [*report.REPORT_TABLES, "genotype_group_counts"]
    for name, rows in counts.items():
        assert published_table(spark, str(tmp_path / "report_build"), name).count() == rows
    genotypes = published_table(spark, str(tmp_path / "report_build"), "genotype_group_counts")
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "patients.parquet")).where("patient_1 <> 52")
    assert genotypes.agg(F.sum("n")).first()[0] == lines.count()
    typed = lambda df, n: {(r[0], r[1]) for r in df.groupBy("scd_genotype_32").agg(n).collect()}
    assert typed(genotypes, F.sum("n")) == typed(lines, F.count("*"))


def fewer_lines(spark, folder, table, rows):
    """Replace a table by its first lines."""
    path = os.path.join(folder, f"{table}.parquet")
    spark.read.parquet(path).where(f"sheet_row < {rows}").coalesce(1).write.parquet(path + ".new")
    part = next(f for f in os.listdir(path + ".new") if f.endswith(".parquet"))
    os.replace(os.path.join(path + ".new", part), path)


def test_input_that_changes_during_a_run(spark, tmp_path, monkeypatch):
    folder, calls = str(tmp_path / "in"), []
    copy_tables(data_dir("sf0.001"), folder)

    def changing(spark, folder):
        calls.append(1)
        result = descriptive.ed_code_frequencies(spark, folder)
        if len(calls) == 1:
            fewer_lines(spark, folder, "procedures", 200)
            fewer_lines(spark, folder, "ed_coding", 100)
        return result

    monkeypatch.setattr(report, "REPORT_TABLES", {"before": FEW["nomogram_facet_points"], "ed_code_frequencies": changing,
                                                  "nomogram_facet_points": FEW["nomogram_facet_points"]})
    report.report_build(spark, folder, str(tmp_path))
    assert len(calls) == 2
    read = lambda name: sorted(map(str, published_table(spark, str(tmp_path / "report_build"), name).collect()))
    monkeypatch.undo()
    assert read("before") == read("nomogram_facet_points") == sorted(map(str, FEW["nomogram_facet_points"](spark, folder).collect()))
    assert read("ed_code_frequencies") == sorted(map(str, FEW["ed_code_frequencies"](spark, folder).collect()))


def test_a_failed_run_leaves_the_earlier_set(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    monkeypatch.setattr(report, "REPORT_TABLES", FEW)
    report.report_build(spark, folder, str(tmp_path))
    root = str(tmp_path / "report_build")
    before = published_table(spark, root, "ed_code_frequencies").collect()

    def failing(spark, folder):
        raise OSError("made up for the test")

    monkeypatch.setattr(report, "REPORT_TABLES", {"ed_code_frequencies": lambda s, f: FEW["ed_code_frequencies"](s, f).limit(1), "last": failing})
    with pytest.raises(OSError):
        report.report_build(spark, folder, str(tmp_path))
    assert published_table(spark, root, "ed_code_frequencies").collect() == before
    with pytest.raises(ValueError):
        published_table(spark, root, "last")


def test_stream_without_lines_and_restarted(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    table = os.path.join(folder, "procedures.parquet")
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "procedures.parquet"))
    lines.limit(0).write.parquet(table)
    assert visit_rates_stream(spark, folder, state=state).count() == 0
    for part in ("sheet_row % 2 = 0", "sheet_row % 2 = 1"):
        lines.where(part).coalesce(1).write.mode("append").parquet(table)
        found = visit_rates_stream(spark, folder, state=state)
    afresh = visit_rates_stream(spark, folder, str(tmp_path))
    assert sorted(map(str, found.collect())) == sorted(map(str, afresh.collect())) and found.count() > 500


def test_an_empty_table_has_no_distinct_values(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert df.agg(distinct_with_null("id")).first()[0] == 2 and df.limit(0).agg(distinct_with_null("id")).first()[0] == 0
