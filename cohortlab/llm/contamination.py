"""Passages of benchmark items in a corpus, also with a few edits.

An item is searched for in overlapping segments of 60 letters and digits, one
every 30, so that any 89 in a row hold a whole segment. With at most e edits, a segment of m characters still shares m + 1 - q (e + 1) q-grams
with the text, all on e + 1 neighbouring diagonals. Regions that reach this
count in one of two overlapping series of diagonal bands are verified by a
banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.characters import codes, gram_hashes
from cohortlab.llm.common import python_ready, text_chunks

GRAM = 12
SEGMENT, STEP = 60, 30
EDIT_SHARE = 0.05
# Benchmarks above this size are searched for in several passes over the corpus.
SLICE_BYTES = 8_000_000
# Places where a text and a segment share a q-gram that are counted at a time.
HITS = 2_000_000
_FILTER_BITS = 22


class BenchmarkIndex:
    """The q-grams of all segments of a bounded set of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items, parts = [], []
        for item, text in items:
            chars, _ = codes([text], digits=True)
            chars = chars[chars > 0]
            last = max(0, len(chars) - SEGMENT)
            segments = [chars[start:start + SEGMENT] for start in [*range(0, last, STEP), last] if len(chars) >= GRAM]
            # an item that repeats itself needs each segment only once
            for part in {part.tobytes(): part for part in segments}.values():
                self.items.append(item)
                parts.append(part)
        self.lengths = np.array(list(map(len, parts)), np.int64)
        # the edits that leave at least one shared q-gram
        self.edits = np.minimum((self.lengths * EDIT_SHARE).astype(np.int64), self.lengths // GRAM - 1)
        self.needed = self.lengths + 1 - GRAM * (self.edits + 1)
        self.padded = np.zeros((len(parts), SEGMENT), np.uint32)
        for i, part in enumerate(parts):
            self.padded[i, :len(part)] = part
        grams = [gram_hashes(p, GRAM) for p in parts]
        owner = np.repeat(np.arange(len(parts)), list(map(len, grams)) if parts else [])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])
        flat = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.grams, self.owner, self.place = flat[order], owner[order], place[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Text number, item, start and end in the text, and edits of every passage found."""
        parts = [(first + found[0], *found[1:]) for first, some in text_chunks(texts) for found in [self._search(some)]]
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 5

    def _search(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        chars, ends = codes(texts, digits=True)
        at = np.flatnonzero(chars)
        chars = chars[at]
        bounds = np.searchsorted(at, ends)
        grams = gram_hashes(chars, GRAM)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.grams, grams[hits], side) for side in ("left", "right"))
        n = high - low
        hits, low, n = hits[n > 0], low[n > 0], n[n > 0]
        text, segment, low = self._regions(hits, low, n, bounds)
        edits, start, end = self._align(chars, bounds, text, segment, low)
        ok = edits <= self.edits[segment]
        text, segment, edits, start, end = text[ok], segment[ok], edits[ok], start[ok], end[ok]
        base = ends[text]
        return text, np.array(self.items, np.int64)[segment] if len(ok) else segment, at[start] - base, at[end - 1] + 1 - base, edits

    def _regions(self, hits: np.ndarray, low: np.ndarray, n: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text, segment and first diagonal of every band with enough shared q-grams.

        The q-gram at each of `hits` is that of the `n` index entries from `low` on.
        Counts add up over pieces of bounded size, since texts and items that repeat
        one character share very many.
        """
        span = int(bounds[-1]) + 2 * SEGMENT
        tallies = [[], []]
        piece = np.cumsum(n) // HITS
        for some in np.split(np.arange(len(n)), np.flatnonzero(np.diff(piece)) + 1):
            entry = np.repeat(low[some], n[some]) + np.arange(n[some].sum()) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
            hit = np.repeat(hits[some], n[some])
            # a diagonal may start before its text does, so the text is taken at the hit
            text = np.searchsorted(bounds, hit, "right") - 1
            whole = hit + GRAM <= bounds[text + 1] if len(hit) else np.zeros(0, bool)
            hit, entry, text = hit[whole], entry[whole], text[whole]
            segment, diagonal = self.owner[entry], hit - self.place[entry] + SEGMENT
            width = 2 * (self.edits[segment] + 1)
            for shift in (0, 1):
                band = (diagonal + shift * width // 2) // width
                tallies[shift].append(np.unique((text * len(self.items) + segment) * span + band, return_counts=True))
        found = []
        for shift, tally in enumerate(tallies):
            keys, place = np.unique(np.concatenate([k for k, _ in tally]), return_inverse=True)
            count = np.bincount(place, np.concatenate([c for _, c in tally]), len(keys))
            owner, band = np.divmod(keys, span)
            text, segment = np.divmod(owner, max(1, len(self.items)))
            width = 2 * (self.edits[segment] + 1)
            first = band * width - shift * width // 2 - SEGMENT
            found.append(np.stack([text, segment, first])[:, count >= self.needed[segment]])
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def _align(self, chars: np.ndarray, bounds: np.ndarray, text: np.ndarray, segment: np.ndarray, low: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fewest edits between each segment and the text from any of the band's diagonals on, all regions at once."""
        if not len(text):
            return (np.zeros(0, np.int64),) * 3
        e = int(self.edits[segment].max())
        band = 4 * e + 3
        lengths = self.lengths[segment]
        columns = np.arange(band)
        far = 1 << 20
        cost = np.zeros((len(text), band), np.int64)
        origin = low[:, None] - e + columns
        for i in range(int(lengths.max())):
            place = low[:, None] - e + columns + i
            inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
            same = inside & (chars[np.clip(place, 0, len(chars) - 1)] == self.padded[segment, i][:, None])
            step = cost + np.where(same, 0, np.where(inside, 1, far))
            drop = np.full_like(cost, far)
            drop[:, :-1] = cost[:, 1:] + 1
            new = np.where(drop < step, drop, step)
            source = np.where(drop < step, np.roll(origin, -1, 1), origin)
            # characters of the text that the segment lacks: carry the best cost to the right
            ranked = np.minimum.accumulate((new - columns) * band + columns, axis=1)
            carried = ranked % band
            new = ranked // band + columns
            source = np.take_along_axis(source, carried, 1)
            live = (i < lengths)[:, None]
            cost, origin = np.where(live, new, cost), np.where(live, source, origin)
        best = cost.argmin(1)
        rows = np.arange(len(text))
        end = np.clip(low - e + best + lengths, bounds[text] + 1, bounds[text + 1])
        start = np.clip(origin[rows, best], bounds[text], end - 1)
        return cost[rows, best], start, end


def longest_passages(text: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray, edits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping segments of an item in a text, and keep the longest passage of each item and text."""
    if not len(text):
        return text, item, start, end, edits
    order = np.lexsort((start, item, text))
    text, item, start, end, edits = (x[order] for x in (text, item, start, end, edits))
    other = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0))
    shift = np.cumsum(other) * (end.max() + 1)
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1]) | other)
    text, item, start = text[first], item[first], start[first]
    end, edits = np.maximum.reduceat(end, first), np.maximum.reduceat(edits, first)
    order = np.lexsort((start, start - end, item, text))
    keep = order[np.append(True, (np.diff(text[order]) != 0) | (np.diff(item[order]) != 0))]
    return text[keep], item[keep], start[keep], end[keep], edits[keep]


def benchmark_indexes(benchmark: DataFrame) -> list[BenchmarkIndex]:
    """Indexes of all benchmark items, each of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, -(-size // SLICE_BYTES))
    part = F.pmod(F.xxhash64("text"), F.lit(slices))
    return [BenchmarkIndex([tuple(r) for r in items.where(part == i).distinct().collect()]) for i in range(slices)]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items occur in the whole texts of `docs`, with up to 5 % edits.

    One row per document row and item found: doc_id, item_id, start and end (in
    characters of the text, end exclusive) of its longest passage, and the most
    edits in a segment of that. Parts of an item count from 89 letters and
    digits on, and shorter ones if they hold a whole segment. Case and everything but letters and digits are ignored. Items
    of fewer than 12 letters and digits are never reported; null
    and empty texts contain nothing. Repeated rows are reported one by one.
    """
    schema = "doc_id long, item_id long, start long, `end` long, edits long"
    found = None
    for index in benchmark_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, item, start, end, edits = longest_passages(*shared.value.search(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text, pa.int64())), *[pa.array(x, pa.int64()) for x in (item, start, end, edits)]],
                    names=["doc_id", "item_id", "start", "end", "edits"])

        part = python_ready(docs).select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, with all their columns."""
    docs = python_ready(docs)
    for index in benchmark_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        @F.pandas_udf("boolean")
        def clean(text, shared=shared):
            import pandas as pd

            out = np.ones(len(text), bool)
            out[shared.value.search(text.tolist())[0]] = False
            return pd.Series(out)

        docs = docs.where(clean("text"))
    return docs
