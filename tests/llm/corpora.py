"""Small made-up corpora for the tests of the corpus operators."""

import os
import random

import pandas as pd

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sa", "to", "vi") for b in ("", "ban", "der", "fil", "gor", "lis", "men", "pok")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "n", "s")) for _ in range(n))


def odd_documents(seed=1):
    """Copies, near copies, shared passages, repeated rows and ids, nulls, empty and long texts; all text is invented."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.choice((3, 25, 60, 120))) for _ in range(25)]
    rows = []
    for text in base:
        rows.append(text)
        if rng.random() < 0.6:
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            rows.append(" ".join(words))
        if rng.random() < 0.3:
            rows.append(text)
    shared = sentence(rng, 45)
    rows += [sentence(rng, 10) + "\n" + shared + "\t" + sentence(rng, 9), shared + "  " + shared.upper(), shared]
    rows += [None, "", " \n\t ", "one", "Één naïve ẞtraße 漢字 𝛀", sentence(rng, 6000)]
    ids = [7 * i % 101 + 1000 * (i % 3) for i in range(len(rows))]
    frame = pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "text": rows, "lang": "xx", "source": ["a" if i % 3 else f"s{i % 5}" for i in range(len(rows))]})
    again = frame.iloc[[2, 2, 5]]
    nameless = frame.iloc[[1, 4]].assign(doc_id=pd.NA)
    out = pd.concat([frame, again, nameless], ignore_index=True)
    out["n_chars"] = pd.array([None if t is None else len(t) for t in out.text], "Int64")
    # extra columns with the names of result columns
    return out.assign(shard="x", node="y", key="z", kept=1, removed=None, length=3, row_key=8)


def documents(spark, frame=None):
    frame = odd_documents() if frame is None else frame
    schema = ("doc_id long, text string, lang string, source string, n_chars long, shard string, node string, key string, kept int,"
              " removed string, length int, row_key int")
    rows = [tuple(None if pd.isna(v) else int(v) if c in ("doc_id", "n_chars", "kept", "length", "row_key") else v for c, v in zip(frame.columns, r))
            for r in frame.itertuples(index=False)]
    return spark.createDataFrame(rows, schema).repartition(3)


def table(spark, name, folder="sf0.001"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))
