"""Helpers shared by the corpus operators: stored stages and vectorised word hashing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ship_package
from cohortlab.sources.workspace import shared_folder, short_lived_shuffles

_ODD = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, **options: int) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder, with these options of the writer, and read it back.

    Later steps then read the table instead of repeating the work, also after
    an executor is lost.
    """
    path = f"{shared_folder(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    with short_lived_shuffles(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """`df`, once the executors can import this package.

    Unless the session says otherwise, it then hands texts to Python in batches
    of 4 MB, since a batch of 10,000 rows may hold a whole partition of texts.
    """
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, "4m")
    return df


def power_of_two(n: float) -> int:
    """The smallest power of two that is at least `n`, and at least 1."""
    return 1 << max(0, int(np.ceil(np.log2(max(n, 1)))))


def row_key() -> Column:
    """A hash that stands for a document row; fully equal rows share it."""
    return F.xxhash64("doc_id", "text")


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def text_slices(batch: pa.RecordBatch, column: int, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about `size` bytes of text, so that arrays made from them stay small."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    part = np.cumsum(lengths) // size
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else [0]
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(low, high - low)


def text_chunks(texts: Sequence[str | None], size: int = 500_000) -> Iterator[tuple[int, list[str | None]]]:
    """Lists of texts of about `size` characters, each with the number of texts before it."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, held = i + 1, 0


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and where each text starts and ends. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = power_of_two(n)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(0x5851F42D4C957F2D), _Powers(0xD1342543DE82EF95)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Rabin-Karp hash of each range values[start:end], the same wherever the range lies."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run data[start:end] of bytes."""
    return range_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than blank, tab and line ends), and the words before each text."""
    solid = np.ones(len(data) + 1, bool)
    solid[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    solid[-1] = False
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    bounds = ends[:-1][ends[:-1] < len(data)]
    first[bounds] = solid[bounds]
    starts = np.flatnonzero(first)
    last = np.zeros(len(data) + 1, bool)
    last[1:] = solid[:-1] & (~solid[1:] | first[1:])
    stops = np.flatnonzero(last)
    return byte_hashes(data, starts, stops), np.searchsorted(starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words, as if all texts were one."""
    starts = np.arange(max(0, len(words) - size + 1))
    return range_hashes(words, starts, starts + size, _WORD_POWERS)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of `size` lower-cased words for each text, sorted, and where each text's set starts.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    data, ends = utf8(column)
    words, before = word_hashes(lower_ascii(data), ends)
    counts = np.diff(before)
    windows = window_hashes(words, size)
    n = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + before[:-1][owner]
    short = counts[owner] < size
    hashes = np.empty(len(owner), np.uint64)
    hashes[~short] = windows[at[~short]]
    hashes[short] = range_hashes(words, at[short], before[1:][owner[short]], _WORD_POWERS)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
