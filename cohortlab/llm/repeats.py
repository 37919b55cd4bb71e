"""Removal of word passages that occur earlier in the corpus.

Every window of consecutive words gets a Rabin-Karp hash. Documents travel in
batches; a batch sends each hash once, sorted and packed by hash range, with
the document that has it first. The task of a range finds the first document
of each hash in the whole corpus and answers with one bit per hash. Windows
that are not the first of their kind merge into intervals of words to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.common import power_of_two, python_ready, text_bytes, utf8, window_hashes, word_hashes

BATCH_BYTES = 4_000_000
# Text whose windows one hash range holds on average.
RANGE_BYTES = 12_000_000
_NO_ID = np.iinfo(np.int64).min


def _first_windows(docs: pa.Table, size: int) -> tuple[np.ndarray, ...]:
    """Distinct window hashes in order, the row that has each first, and for all windows their row, start and hash number."""
    data, ends = utf8(docs["text"])
    words, before = word_hashes(data, ends)
    hashes = window_hashes(words, size)
    row = np.searchsorted(before, np.arange(len(hashes)), "right") - 1
    at = np.flatnonzero(np.arange(len(hashes)) + size <= before[row + 1]) if len(hashes) else np.zeros(0, np.int64)
    distinct, first, number = np.unique(hashes[at], return_index=True, return_inverse=True)
    return distinct, row[at[first]], row[at], at - before[row[at]], number, at[first] - before[row[at[first]]]


def _in_order(docs: pa.Table) -> pa.Table:
    """Rows by document: a null id comes first, rows of one id follow their text's hash."""
    return docs.sort_by([("order", "ascending"), ("tie", "ascending")])


def _join_words(text: str, keep: np.ndarray) -> str:
    words = text.encode("utf-8").split()
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode("utf-8")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window whose word sequence starts earlier in the corpus.

    A word is a run of characters other than blank, tab and line ends, and a
    window is `window` consecutive words of one document. "Earlier" means in a
    document of smaller id, or further ahead in the same one. All windows are
    judged on the texts as given. Returns doc_id, n_words, n_removed, removed
    (array of word intervals, end exclusive) and text (the words left, joined
    by single blanks).

    A null text has no words. Texts shorter than a window stay whole. A null id
    comes before all others. Rows that share an id are ordered by their texts;
    fully equal rows count as one document and get equal results. An empty
    table gives no rows.
    """
    rows = python_ready(docs).select("doc_id", "text")
    size = rows.agg(F.sum(text_bytes())).first()[0] or 0
    batches, ranges = power_of_two(size / BATCH_BYTES), power_of_two(size / RANGE_BYTES)
    shift = np.uint64(64 - (ranges.bit_length() - 1)) if ranges > 1 else None
    rows = rows.select("doc_id", "text", F.coalesce("doc_id", F.lit(int(_NO_ID))).alias("order"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"))
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("order", "tie"), F.lit(batches)))

    def send(docs: pa.Table) -> pa.Table:
        """The distinct hashes of a batch for each range, with the document that has each first."""
        docs = _in_order(docs)
        distinct, first, *_ = _first_windows(docs, window)
        part = (distinct >> shift).astype(np.int64) if shift is not None else np.zeros(len(distinct), np.int64)
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        order, tie = docs["order"].to_numpy(), docs["tie"].to_numpy()
        out = []
        for i in np.flatnonzero(np.diff(cuts)):
            some, owner = distinct[cuts[i]:cuts[i + 1]], first[cuts[i]:cuts[i + 1]]
            owners, owner = np.unique(owner, return_inverse=True)
            narrow = np.uint16 if len(owners) < 1 << 16 else np.uint32
            # bytes of equal weight lie together, so the shuffle's compression finds the common leading ones
            out.append({"range": int(i), "batch": docs["batch"][0].as_py(),
                        "hashes": np.ascontiguousarray(some.view(np.uint8).reshape(-1, 8).T).tobytes(),
                        "owner": owner.astype(narrow).tobytes(), "order": order[owners].tobytes(), "tie": tie[owners].tobytes()})
        return pa.Table.from_pylist(out, schema=sent)

    sent = pa.schema([("range", pa.int64()), ("batch", pa.int64()), *[(c, pa.binary()) for c in ("hashes", "owner", "order", "tie")]])

    def answer(parts: pa.Table) -> pa.Table:
        """For each batch, one bit per hash it sent: whether an earlier document has it."""
        hashes, order, tie = [], [], []
        for part in parts.to_pylist():
            hashes.append(np.ascontiguousarray(np.frombuffer(part["hashes"], np.uint8).reshape(8, -1).T).view(np.uint64).ravel())
            owners = len(part["order"]) // 8
            owner = np.frombuffer(part["owner"], np.uint16 if owners < 1 << 16 else np.uint32)
            order.append(np.frombuffer(part["order"], np.int64)[owner])
            tie.append(np.frombuffer(part["tie"], np.int64)[owner])
        cuts = np.cumsum([0, *map(len, hashes)])
        flat, order, tie = np.concatenate(hashes), np.concatenate(order), np.concatenate(tie)
        by = np.argsort(flat, kind="stable")
        new = np.append(True, flat[by][1:] != flat[by][:-1])
        group = np.cumsum(new) - 1
        least = np.minimum.reduceat(order[by], np.flatnonzero(new))[group]
        same = order[by] == least
        tied = np.where(same, tie[by], np.iinfo(np.int64).max)
        least_tie = np.minimum.reduceat(tied, np.flatnonzero(new))[group]
        later = np.empty(len(flat), bool)
        later[by] = ~same | (tied > least_tie)
        bits = [np.packbits(later[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"batch": parts["batch"], "range": parts["range"], "n": pa.array(np.diff(cuts)), "later": pa.array(bits, pa.binary())})

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Cut the windows that are not the first of their kind."""
        docs = _in_order(docs)
        distinct, first, row, start, number, first_start = _first_windows(docs, window)
        later = [np.unpackbits(np.frombuffer(a["later"], np.uint8), count=a["n"]).astype(bool)
                 for a in sorted(answers.to_pylist(), key=lambda a: a["range"])]
        later = np.concatenate([np.zeros(0, bool), *later])
        order, tie = docs["order"].to_numpy(), docs["tie"].to_numpy()
        # equal rows are one document: each is compared with the first of them only by position
        same = (order[row] == order[first[number]]) & (tie[row] == tie[first[number]])
        gone = later[number] | ~same | (start > first_start[number])
        texts = [t or "" for t in docs["text"].to_pylist()]
        cuts = np.searchsorted(row, np.arange(len(texts) + 1))
        out = {"n_words": [], "n_removed": [], "removed": [], "text": []}
        for i, text in enumerate(texts):
            n = cuts[i + 1] - cuts[i] + window - 1 if cuts[i + 1] > cuts[i] else len(text.encode("utf-8").split())
            marks = np.zeros(n + 1, np.int64)
            at = start[cuts[i]:cuts[i + 1]][gone[cuts[i]:cuts[i + 1]]]
            marks[at] += 1
            marks[at + window] -= 1
            keep = np.cumsum(marks[:-1]) == 0
            edge = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]).astype(np.int8)))
            out["n_words"].append(n)
            out["n_removed"].append(int(n - keep.sum()))
            out["removed"].append([{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)])
            out["text"].append(_join_words(text, keep))
        interval = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(out["n_words"], pa.int64()), "n_removed": pa.array(out["n_removed"], pa.int64()),
                         "removed": pa.array(out["removed"], interval), "text": pa.array(out["text"], pa.string())})

    answers = (rows.groupBy("batch").applyInArrow(send, "range long, batch long, hashes binary, owner binary, order binary, tie binary")
               .groupBy("range").applyInArrow(answer, "batch long, range long, n long, later binary"))
    return rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, removed array<struct<start:long,`end`:long>>, text string")
