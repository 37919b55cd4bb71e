"""Line rules and fill-in-the-middle examples against plain readings of whole texts."""

import hashlib
import re
from collections import Counter

import pytest

from cohortlab.llm import fill_middle, line_rules, queries
from tests.llm.corpora import documents, sentence, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


@pytest.fixture(scope="module", params=["odd", "sf"])
def docs(request, spark):
    return documents(spark) if request.param == "odd" else table(spark, "documents").repartition(4)


def counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    phrases = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if phrases[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_over_whole_texts(docs):
    found = line_rules.without_bad_lines(docs).collect()
    expected = Counter((r["doc_id"], *counts(r["text"] or "")) for r in docs.select("doc_id", "text").collect())
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found) == expected
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in found)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_bad_lines_go_and_documents_that_lose_much_are_rejected(spark):
    # made-up lines, one for each rule
    bad = {"Home | News | Sport | Weather": "navigation", "Read more": "navigation", "a line that just stops": "punctuation",
           "WOW!! SO!! MANY!! MARKS!!": "punctuation", "Copyright 2020 by nobody. All rights reserved.": "boilerplate"}
    good = [" ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(12)]
    texts = ["\n".join([*good[:6], "", *bad, *good[6:]]), "\n".join([*good[:5], *(f"no end {i}" for i in range(40))]), "\n".join(good), "", None]
    rows = {r["doc_id"]: r for r in line_rules.without_bad_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(r["line"], r["rule"]) for r in rows[0]["removed"]] == list(zip(range(7, 12), bad.values()))
    assert rows[0]["text"] == "\n".join([*good[:6], "", *good[6:]]) and rows[0]["kept"]
    assert not rows[1]["kept"] and not rows[1]["base_failed"] and rows[1]["lost"] > 0.3
    assert rows[2]["kept"] and rows[2]["text"] == texts[2] and rows[2]["removed"] == []
    assert rows[3]["base_failed"] and rows[4]["base_failed"] and rows[4]["text"] == ""


def test_labelled_documents_are_told_apart(spark):
    labels = table(spark, "labels", "sf0.01")
    judged = line_rules.without_bad_lines(table(spark, "documents", "sf0.01")).join(labels, "doc_id").where("n_words >= 50")
    rows = judged.select("kept", "quality").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) >= 0.98 * len(rows)


def example(doc, text):
    """The three parts of a text by a plain reading of the rules."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    return len(units), form, f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_middle_filling_examples(spark, docs):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]
    odd = [(9001, "a<P>b"), (9002, "<" * 50), (9003, "0" * 70000), (9004, "x" * 70000 + " é"), (9005, "漢字" * 3000), (9006, "a\r\n\x00b 1")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    found = fill_middle.fill_in_middle(both)
    assert Counter(map(tuple, found.collect())) == Counter((d, *example(d, t)) for d, t in rows + odd)
    back = found.select("doc_id", fill_middle.original_text(found["output"], found["form"])).collect()
    assert Counter(map(tuple, back)) == Counter(rows + odd)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(none).count() == line_rules.without_bad_lines(none).count() == 0


def test_shared_chunks_are_summed_up_once():
    import random

    rng = random.Random(4)
    shared = sentence(rng, 3000)
    texts = [(sentence(rng, 20 + i) + shared + sentence(rng, 30)).encode() for i in range(5)]
    cut = [set(fill_middle.chunks(t)) for t in texts]
    assert all(b"".join(fill_middle.chunks(t)) == t for t in texts)
    assert len(set.intersection(*cut)) > 0.8 * min(map(len, cut)) > 20


def test_checksums_of_examples(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in table(spark, "documents").collect()}
    for r in queries.middle_filling_examples(spark, folder).collect():
        n, form, output, prefix, middle = example(r["doc_id"], texts[r["doc_id"]] or "")
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
