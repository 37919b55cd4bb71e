"""Credentials in texts: fixed patterns, and strings that have the format of known credentials."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.automata import FormatAutomaton
from cohortlab.llm.common import python_ready

# Kind, pattern, the group that holds the secret and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# The same matches, found faster: shorter runs are passed over at once.
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
# What the automata score: long runs of credential characters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
OTHER = "other"
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns that are long enough, by kind and start."""
    spans = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "hex":
            pattern = _LONG_HEX
        elif kind == "assign" and not _KEYWORD.search(text):
            continue
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return spans


def ordered(spans: list[Span]) -> list[Span]:
    """Spans by start, then kind in the order of the patterns, learned formats last."""
    kinds = [*PATTERNS, *(f"like_{k}" for k in PATTERNS)]
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))


def untouched_candidates(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Candidates that share no character with any of the spans."""
    taken = sorted((start, end) for _, start, end in spans)
    at = reach = 0  # spans that start before the candidate ends, and where the last of them ends
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= m.start():
            yield m


def labelled_strings(docs: DataFrame, documents: int = 20_000, per_kind: int = 300) -> dict[str, list[str]]:
    """Strings of each credential kind, and candidates of no kind as `other`, to learn formats from.

    They come from about `documents` rows, picked by a hash of the id; each kind
    keeps at most `per_kind` distinct strings of at most 200 characters.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for kind, start, end in spans:
                    secret = PATTERNS[kind][0].match(text, start)[PATTERNS[kind][1]]
                    out.append((kind, secret[:200]))
                out += [(OTHER, m[0][:200]) for m in untouched_candidates(text, spans)]
            yield pa.RecordBatch.from_pydict({"kind": pa.array([o[0] for o in out], pa.string()),
                                              "value": pa.array([o[1] for o in out], pa.string())})

    step = max(1, docs.count() // documents)
    some = python_ready(docs).where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0))
    found = some.select("text").mapInArrow(extract, "kind string, value string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_kind).orderBy("kind", "n").collect()
    strings: dict[str, list[str]] = {}
    for row in rows:
        strings.setdefault(row["kind"], []).append(row["value"])
    return strings


class FormatScorer:
    """Tells whether a string looks like one of the learned credential formats."""

    def __init__(self, strings: dict[str, list[str]]):
        self.formats = {k: FormatAutomaton(v) for k, v in strings.items() if v}
        self.other = self.formats.pop(OTHER, None)
        # a string must look at least as typical as all but a hundredth of the examples
        self.least = {k: float(np.quantile([f.score(s) for s in strings[k]], 0.01)) for k, f in self.formats.items()}

    def kind(self, text: str) -> str | None:
        """The likeliest format that fits better than what is no credential, if any."""
        scores = {k: f.score(text) for k, f in self.formats.items()}
        best = max(scores, key=scores.get, default=None)
        if best is None or scores[best] < self.least[best]:
            return None
        return None if self.other and self.other.score(text) >= scores[best] else best


def credential_spans(docs: DataFrame) -> DataFrame:
    """Credentials in every whole text: doc_id and spans, an array of (kind, start, end).

    Positions are in characters, end exclusive. The kinds assign, access and
    hex are matches of fixed patterns. Automata learned from such matches add
    like_assign, like_access and like_hex: strings of 12 and more credential
    characters that no pattern touches but whose format fits. Spans
    are ordered by start, then kind. A text that is null, empty or without
    credentials has an empty array. Repeated rows are scanned one by one; an
    empty table gives no rows.
    """
    scorer = FormatScorer(labelled_strings(docs))

    def scan(text: str) -> list[Span]:
        spans = pattern_spans(text)
        like = [(f"like_{kind}", *m.span()) for m in untouched_candidates(text, spans) if (kind := scorer.kind(m[0]))]
        return ordered(spans + like)

    schema = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in scan(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, schema)], names=["doc_id", "spans"])

    return python_ready(docs).select("doc_id", "text").mapInArrow(
        scan_all, "doc_id long, spans array<struct<kind:string,start:int,`end`:int>>")
