"""Removal of lines that repeat earlier lines of the corpus, word for word or nearly.

Lines get minimum hashes of their character shingles. Bands of these hashes
bring similar lines together with high recall; full shingle sets then decide,
and union-find over the links keeps the first line of each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.characters import gram_hashes
from cohortlab.llm.common import byte_hashes, mix, python_ready, row_key, stored, text_slices, utf8
from cohortlab.llm.links import connected_components, exact_links, in_blocks, join_checked
from cohortlab.llm.regions import FOUND, loose_clusters, near_in_order, two_bits

SHINGLE = 4
BANDS, ROWS = 16, 5
BINS = BANDS * ROWS
SKETCHES = ("sketch_a", "sketch_b", "sketch_c")
SKETCH_PLACES = 32 * len(SKETCHES)
# Lines in one cluster may differ in as many of the 80 values as lines of this similarity do; links need 0.8.
# Places without a value always agree.
LOOSE = 1 - (1 - 0.58) * BINS / SKETCH_PLACES
DEALS = 8
NEIGHBOURS = 4096
ROWS_PER_TASK = 500_000
_EMPTY = np.uint32(0xFFFFFFFF)
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_ORDERS = mix(np.arange(1, BINS + 1, dtype=np.uint64))


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, start and end of each line in them, and the lines before each text."""
    data, ends = utf8(column)
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(ends, breaks, "right") - 1
    n = np.bincount(text, minlength=len(ends) - 1) + 1
    before = np.concatenate([[0], np.cumsum(n)])
    starts, stops = np.zeros(before[-1], np.int64), np.zeros(before[-1], np.int64)
    starts[before[:-1]], stops[before[1:] - 1] = ends[:-1], ends[1:]
    number = np.arange(len(breaks)) + text
    stops[number], starts[number + 1] = breaks, breaks + 1
    return data, starts, stops, before


def _solid(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether a line has anything but blanks."""
    before = np.concatenate([[0], np.cumsum((data != 32) & ((data < 9) | (data > 13)))])
    return before[stops] > before[starts]


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """A number for each character, made of its UTF-8 bytes, and the characters before each byte (None if they are one to one)."""
    heads = (data & 0xC0) != 0x80
    if heads.all():
        return data, None
    at = np.flatnonzero(heads)
    words = np.ndarray((len(data),), "<u4", np.append(data, np.zeros(3, np.uint8)), strides=(1,))[at]
    length = np.minimum(np.diff(at, append=len(data)), 4).astype(np.uint32)
    return words & (np.uint32(0xFFFFFFFF) >> (np.uint32(32) - 8 * length)), np.concatenate([[0], np.cumsum(heads)])


def _shingles(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of 4 characters in each line, with the line's number; a shorter line is one shingle."""
    chars, before = _characters(data)
    first, last = (starts, stops) if before is None else (before[starts], before[stops])
    n = np.maximum(last - first - SHINGLE + 1, 0)
    line = np.repeat(np.arange(len(starts)), n)
    at = np.arange(len(line)) + np.repeat(first - np.cumsum(n) + n, n)
    short = np.flatnonzero(n == 0)
    hashes = np.concatenate([gram_hashes(chars, SHINGLE)[at], byte_hashes(data, starts[short], stops[short])])
    return hashes, np.concatenate([line, short])


def line_shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text taken as one line, and where each set starts."""
    data, ends = utf8(column)
    hashes, line = _shingles(data, ends[:-1], ends[1:])
    order = np.lexsort((hashes, line))
    hashes, line = hashes[order], line[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1]))[:len(line)]
    return hashes[new], np.searchsorted(line[new], np.arange(len(ends)))


def _signatures(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """Minimum hashes of each line, one per bin, that agree between two lines as if drawn independently.

    Shingles are dealt to the bins, and each bin keeps its smallest hash. Bins
    left empty are dealt to again with other hashes; the few that short lines
    still leave empty take the minimum over the whole line.
    """
    out = np.full((lines, BINS), _EMPTY, np.uint32)
    for _ in range(DEALS):
        place = line * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        dealt = np.full(lines * BINS, _EMPTY, np.uint32)
        np.minimum.at(dealt, place, (hashes & np.uint64(0xFFFFFFFE)).astype(np.uint32))
        out = np.where(out == _EMPTY, dealt.reshape(out.shape), out)
        again = (out == _EMPTY).any(1)[line]
        hashes, line = mix(hashes[again] + _NEXT), line[again]
        if not len(line):
            return out
    for k in range(BINS):
        empty = (out[:, k] == _EMPTY)[line]
        values = mix(hashes[empty] ^ _ORDERS[k]) & np.uint64(0xFFFFFFFE)
        np.minimum.at(out[:, k], line[empty], values.astype(np.uint32))
    return out


def _numbered(docs: DataFrame, sketches: bool) -> DataFrame:
    """One row per line that is not blank: its hash, document and number in it, and on demand size, band keys and sketch."""

    names = ["node", "doc_id", "key", "line", "size", "bands", *SKETCHES]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                data, starts, stops, before = _lines(part.column(2))
                text = np.repeat(np.arange(part.num_rows), np.diff(before))
                number = np.arange(len(text)) - before[text]
                solid = _solid(data, starts, stops)
                starts, stops, text, number = starts[solid], stops[solid], text[solid], number[solid]
                node = byte_hashes(data, starts, stops)
                columns = [pa.array(node.view(np.int64)), *[part.column(i).take(pa.array(text)) for i in (0, 1)], pa.array(number.astype(np.int32))]
                if not sketches:
                    yield pa.RecordBatch.from_arrays(columns, names=names[:4])
                    continue
                signature = _signatures(*_shingles(data, starts, stops), len(starts))
                sketch = two_bits(np.pad(signature >> np.uint32(5), ((0, 0), (0, SKETCH_PLACES - BINS)))).view(np.int64)
                keys = signature[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
                band = np.arange(BANDS, dtype=np.uint64)
                key = np.zeros(keys.shape[:2], np.uint64) + band
                for r in range(ROWS):
                    key = mix(key * _NEXT + keys[:, :, r])
                # half of the hash takes half of the disk; sketches part the few lines that then meet by chance
                key = (key >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(stops - starts), pa.FixedSizeListArray.from_arrays(pa.array(key), BANDS).cast(pa.list_(pa.int32())),
                     *[pa.array(x) for x in sketch.T]],
                    names=names)

    rows = python_ready(docs).select("doc_id", row_key().alias("key"), "text")
    more = ", size long, bands array<int>" + "".join(f", {c} long" for c in SKETCHES) if sketches else ""
    return rows.mapInArrow(describe, "node long, doc_id long, key long, line int" + more)


def _sketch_words(table: pa.Table) -> np.ndarray:
    sketch = table["sketch"].combine_chunks()
    return np.stack([sketch.field(c).to_numpy(zero_copy_only=False) for c in SKETCHES], axis=1).view(np.uint64)


def _neighbours(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Lines with the same band key whose sketches look similar, linked into trees."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    band, node = table["band"].to_numpy(), table["node"].to_numpy()
    last = band & 0xFFFFFFFF
    band = band - last
    sketch = np.stack([*[table[c].to_numpy() for c in SKETCHES[:-1]], last], axis=1).view(np.uint64)
    ends = band.min(), band.max()
    order = np.argsort(band)
    again = np.concatenate([[False], band[order][1:] == band[order][:-1], [False]])
    order = order[again[1:] | again[:-1]]  # only keys of several lines
    order = order[np.lexsort((node[order], *sketch[order].view(np.int64).T[::-1], band[order]))]
    band, node, sketch = band[order], node[order], sketch[order]
    yield from near_in_order(band, node, sketch, LOOSE, reach, ends)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove so that one line stays of each component of similar lines.

    Two lines are linked if 100 * intersection >= `percent` * union of their sets
    of shingles of 4 characters. The first line of a component stays: the one of the
    smallest doc_id, and of the smallest number there. Returns one row per
    document with a line that is not blank: doc_id, key (a hash of id and
    text), n_lines (such lines) and removed (array of line numbers from 0, in order).

    Blank lines, null and empty texts are left alone. A null id comes first;
    fully equal rows count as one document. An empty table gives no rows.
    """
    first = F.struct("doc_id", "key", "line")
    lines = _numbered(docs, sketches=True).groupBy(F.col("node").alias("hash")).agg(
        F.min(first).alias("first"), *[F.first(c).alias(c) for c in ("size", "bands", *SKETCHES)])
    # numbers in a row take half of the disk that hashes take, in every band
    lines = stored(lines.withColumn("node", F.monotonically_increasing_id()))
    tasks = max(1, lines.count() * BANDS // ROWS_PER_TASK)
    banded = lines.select(F.explode("bands").alias("band"), *SKETCHES, "node")
    region = F.shiftleft(F.col("band").cast("long"), 32)
    # the last part of the sketch has 32 bits and fits below the key
    packed = banded.select(region.bitwiseOR(F.col(SKETCHES[-1])).alias("band"), *SKETCHES[:-1], "node")
    reach = NEIGHBOURS
    found = packed.repartitionByRange(tasks, *packed.columns).mapInArrow(lambda batches: _neighbours(batches, reach), FOUND)
    rows = banded.select(region.alias("region"), "node", F.struct(*SKETCHES).alias("sketch"))
    clusters = loose_clusters(found, rows, LOOSE, _sketch_words)
    members = in_blocks(stored(lines.join(clusters, "node").select("cluster", "node", "size", "first.key", "first.line")))
    members = members.select("key", F.struct("line", "task", "pair", "node").alias("line"))
    wanted = stored(members.groupBy("key").agg(F.collect_list("line").alias("lines")))
    texts = join_checked(docs.select(row_key().alias("key"), "text"), wanted, ["key"], 200)
    texts = (texts.select(F.split("text", "\n").alias("all"), F.explode("lines").alias("l"))
             .select("l.task", "l.pair", "l.node", F.col("all")[F.col("l.line")].alias("text")))
    groups = connected_components(exact_links(texts, line_shingle_sets, percent))
    named = lines.select("hash", "node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"))
    kept = named.join(kept, "component").select(F.col("hash").alias("node"), "kept")
    return (_numbered(docs, sketches=False).join(kept, "node").groupBy("doc_id", "key")
            .agg(F.count_distinct("line").alias("n_lines"),
                 F.array_sort(F.collect_set(F.when(~F.col("kept").eqNullSafe(first), F.col("line")))).alias("removed")))


@F.pandas_udf(T.StringType())
def _lines_left(text: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of these numbers, by one pass over each."""
    out = []
    for t, numbers in zip(text, gone):
        removed = set() if numbers is None else set(numbers.tolist())
        out.append(None if t is None else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in removed))
    return pd.Series(out, dtype=object)


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` without their repeated lines, with all their columns.

    A row all of whose lines repeat earlier ones goes as a whole. Where there is
    a column n_chars, it follows the new text.
    """
    found = repeated_lines(docs, percent).where(F.size("removed") > 0)
    found = stored(found.select(F.col("key").alias("found_key"), F.col("removed").alias("found_lines"), (F.size("removed") == F.col("n_lines")).alias("found_all")))
    # whole rows in one column, so that no name of theirs can clash
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("found_key"))
    joined = keyed.join(found, "found_key", "left").where(~F.coalesce("found_all", F.lit(False)))
    # only texts that lose lines go through Python
    left = _lines_left(F.when(F.col("found_lines").isNotNull(), F.col("row.text")), "found_lines")
    text = F.when(F.col("found_lines").isNull(), F.col("row.text")).otherwise(left)
    joined = joined.select("row", text.alias("left"))
    new = {"text": F.col("left")} | ({"n_chars": F.length("left").cast("long")} if "n_chars" in docs.columns else {})
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
