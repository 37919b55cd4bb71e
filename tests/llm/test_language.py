"""Language identification, by held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.language import fit_language_model, in_known_language, predicted_languages
from tests.llm.corpora import documents, table


def test_held_out_accuracy(spark):
    docs = table(spark, "documents", "sf0.01")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    rows = predicted_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["accepted"] for r in rows) >= 0.98 * len(rows)


@pytest.mark.parametrize("unknown", ["en", "de", "es", "fr"])
def test_texts_in_a_language_left_out_are_rejected(spark, unknown):
    docs = table(spark, "documents", "sf0.01")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out & (F.col("lang") != unknown)))
    rows = predicted_languages(docs, model).join(docs.select("doc_id", "lang", held_out.alias("held_out")), "doc_id").collect()
    strange = [r["accepted"] for r in rows if r["lang"] == unknown]
    known = [r["accepted"] for r in rows if r["held_out"] and r["lang"] != unknown]
    assert sum(strange) <= 0.1 * len(strange) and sum(known) >= 0.95 * len(known)


def test_odd_texts_and_columns(spark):
    docs = documents(spark)
    model = fit_language_model(table(spark, "documents"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 = 15"), (None, "the and of the")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in predicted_languages(odd, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and found[1]["score"] == 0 and found[None]["lang_pred"] != "und"
    assert in_known_language(odd, model).where("doc_id < 4").count() == 0
    assert in_known_language(docs, model).columns == docs.columns
    assert predicted_languages(docs, model).count() == docs.count()


def test_without_labels_no_language_is_known(spark):
    model = fit_language_model(documents(spark).limit(0))
    assert {r["lang_pred"] for r in predicted_languages(documents(spark), model).collect()} == {"und"}
