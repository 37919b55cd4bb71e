"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

Cuts lie between units, a unit being a run of letters A-Z or any other single
character. To count units without reading the same passage twice, a rolling
hash of the last bytes cuts each text into chunks; a passage that many texts
share falls into the same chunks wherever it stands. A cache, keyed by the whole
content of a chunk, keeps the chunk's summary: its number of units and whether a
run of letters may go on across its two ends. Sums of these summaries give the
units of a text and the chunk in which a cut lies, and only that chunk is read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.common import mix, python_ready, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Chunks have about 2**CHUNK_BITS bytes; cuts closer than SHORTEST_CHUNK to the one before are passed over.
CHUNK_BITS, SHORTEST_CHUNK = 8, 32
# Longer chunks are summed up anew each time, and a full cache starts again, so a task's memory stays bounded.
LONGEST_CACHED, CACHE_BYTES = 1 << 16, 1 << 25

_UNIT = re.compile(rb"[A-Za-z]+|[\x00-\x7f]|[\xc0-\xff][\x80-\xbf]*")
_LETTERS = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut UTF-8 text where the rolling hash of the last 16 bytes is small, never inside a character."""
    data = np.frombuffer(text, np.uint8)
    rolling = _BYTE_VALUES[data]
    for reach in (1, 2, 4, 8):
        if reach < len(data):
            rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
    cuts = np.flatnonzero((rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) & ((data[1:] & 0xC0) != 0x80)) + 1
    cuts = cuts[np.diff(cuts, prepend=0) >= SHORTEST_CHUNK].tolist()
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]


class ChunkSummaries(dict):
    """Units of a chunk, and whether it starts and ends with a letter; worked out once for equal chunks."""

    held = 0

    def __missing__(self, chunk: bytes) -> tuple[int, bool, bool]:
        summary = len(_UNIT.findall(chunk)), chunk[0] in _LETTERS, chunk[-1] in _LETTERS
        if len(chunk) <= LONGEST_CACHED:
            self.held += len(chunk)
            if self.held > CACHE_BYTES:
                self.clear()
                self.held = len(chunk)
            self[chunk] = summary
        return summary


class Units:
    """The units of one text, counted from the summaries of its chunks."""

    def __init__(self, text: bytes, summaries: ChunkSummaries):
        self.text, self.count = text, 0
        self.chunks, self.before, self.open, self.at = chunks(text) if text else [], [], [], []
        letter, at = False, 0
        for chunk in self.chunks:
            units, first, last = summaries[chunk]
            self.before.append(self.count)
            self.open.append(first and letter)
            self.at.append(at)
            self.count += units - self.open[-1]
            letter, at = last, at + len(chunk)

    def start(self, unit: int) -> int:
        """Bytes before a unit; the text's length for the number of all units."""
        if unit >= self.count:
            return len(self.text)
        i = bisect_right(self.before, unit) - 1
        found = _UNIT.finditer(self.chunks[i])
        return self.at[i] + next(islice(found, unit - self.before[i] + self.open[i], None)).start()


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: str = "1") -> DataFrame:
    """Turn every whole text into one training example for filling gaps.

    Columns: doc_id, n (units of the text), form, output, prefix_chars and
    middle_chars (code points, null in plain texts). The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    (the text unchanged). Both cuts and the form depend on the doc_id and `seed`
    only, through a SHA-256 digest, so a rerun gives the same examples.

    Null counts as an empty text; empty texts and those that hold one of the
    three markers stay plain. Repeated rows and ids give the same example each
    time, a null doc_id has draws of its own, and an empty table gives no rows.
    """
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            rows = []
            for text, *h in zip(*(column.to_pylist() for column in batch.columns[1:])):
                text = text or ""
                units = Units(text.encode(), summaries)
                if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= 100 - plain_percent:
                    rows.append((units.count, "plain", text, None, None))
                    continue
                low, high = (units.start(cut) for cut in sorted(draw % (units.count + 1) for draw in h[:2]))
                prefix, middle, suffix = (part.decode() for part in (units.text[:low], units.text[low:high], units.text[high:]))
                if h[3] % 100 < suffix_first_percent:
                    form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                else:
                    form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                rows.append((units.count, form, output, len(prefix), len(middle)))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), types)],
                                             names=["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"])

    return python_ready(docs).select("doc_id", "text", *draws).mapInArrow(
        transform, "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long")


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    middle = F.substring_index(output, MIDDLE, -1)
    parts = F.split(F.substring_index(output, MIDDLE, 1), f"{PREFIX}|{SUFFIX}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], middle, parts[2]))
            .otherwise(F.concat(parts[2], middle, parts[1])))
