"""Line-first cleaning: bad lines are removed, and documents that lose too much with them are rejected.

Every line is judged on its own by three rules, in this order:

* navigation: items between separators such as ``|``, or nothing but the label of a menu entry;
* punctuation: no closing mark at its end, or stray symbols and doubled marks all over it;
* boilerplate: a short line with a copyright, licence, cookie or similar notice.

Counts over the whole text (words, symbols, repeated lines and phrases) reject
documents that are too short or repeat themselves, whatever their lines look like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.common import byte_hashes, python_ready, text_slices, utf8, window_hashes, word_hashes

# Marks that may close a sentence, a quotation or a list heading, in several scripts.
CLOSING_MARKS = tuple(".!?…:;\"'”’»)]。！？；：」）؟।")
SYMBOLS = "#*$%&|<>"
_STRAY = re.compile(r"[#*$%&<>]|[!?]{2,}")
_SEPARATOR = re.compile(r"[|»›•·]")
_MENU_LABEL = re.compile(r"(home|menu|search|log ?in|log ?out|sign (in|up)|register|next|previous|back( to top)?|read more|share|print"
                         r"|contact( us)?|about( us)?|site ?map|skip to content)\W*", re.IGNORECASE)
_NOTICE = re.compile(r"copyright|©|all rights reserved|licen[sc]ed under|released under the|terms of (use|service)|privacy policy"
                     r"|cookies|javascript|lorem ipsum|powered by|click here|subscribe to", re.IGNORECASE)
NOTICE_WORDS = 30

SCHEMA = ("doc_id long, text string, removed array<struct<line:int,rule:string>>, n_words long, word_chars long, n_symbols long,"
          " n_dup_lines long, n_repeat_words long, lost double, base_failed boolean, kept boolean")


def failed_rule(line: str, words: int) -> str | None:
    """The first rule that a line of `words` words breaks, if any."""
    separators = len(_SEPARATOR.findall(line))
    if separators >= 2 and 5 * separators >= words or words <= 4 and _MENU_LABEL.fullmatch(line.strip()):
        return "navigation"
    if not line.rstrip().endswith(CLOSING_MARKS) or 5 * len(_STRAY.findall(line)) > words:
        return "punctuation"
    if words <= NOTICE_WORDS and _NOTICE.search(line):
        return "boilerplate"
    return None


def split_lines(text: str) -> tuple[str, list[dict], float]:
    """A text without its bad lines, those lines with the rule each broke, and the share of words lost."""
    left, removed, words, lost = [], [], 0, 0
    for i, line in enumerate(text.split("\n")):
        n = len(line.split())
        rule = failed_rule(line, n) if n else None
        words += n
        if rule:
            removed.append({"line": i, "rule": rule})
            lost += n
        else:
            left.append(line)
    return "\n".join(left), removed, lost / max(words, 1)


def _repeats(group: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again in its group, and whether it occurred before."""
    order = np.lexsort((keys, group))
    same = (keys[order][1:] == keys[order][:-1]) & (group[order][1:] == group[order][:-1])
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_other[order[1:]] = earlier[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def text_counts(texts: pa.Array, phrase: int = 3) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    Words are runs of characters other than blank, tab and line ends. A line
    with a word counts as repeated if it equals an earlier line of its text; a
    word counts as repeated if it lies in `phrase` consecutive words that occur
    more than once in the text.
    """
    data, ends = utf8(texts)
    words, before = word_hashes(data, ends)
    visible = ~((data == 32) | ((data >= 9) & (data <= 13)))

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    n_words = np.diff(before)
    # a line ends at the next line feed or with its text
    feeds = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.unique(np.concatenate([feeds[:-1] + 1, ends[:-1]]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(ends, starts, side="right") - 1
    stops = np.minimum(feeds[np.searchsorted(feeds, starts)], ends[owner + 1])
    seen = np.append(0, np.cumsum(visible))
    full = seen[stops] > seen[starts]
    starts, stops, owner = starts[full], stops[full], owner[full]
    again = _repeats(owner, byte_hashes(data, starts, stops))[1]
    # phrases lie within one text
    phrases = window_hashes(words, phrase)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    inside = text_of[:len(phrases)] == text_of[len(text_of) - len(phrases):]
    at = np.flatnonzero(inside)
    common = at[_repeats(text_of[at], phrases[at])[0]]
    covered = np.zeros(len(words), bool)
    for i in range(phrase):
        covered[common + i] = True
    return [n_words, per_text(visible & ((data & 0xC0) != 0x80), ends), per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), ends),
            np.bincount(owner[again], minlength=len(n_words)), per_text(covered, before)]


def without_bad_lines(docs: DataFrame, most_lost: float = 0.3, fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Every document without its bad lines, and whether it is worth keeping.

    Columns: doc_id, text (the lines that are left), removed (number of each
    removed line, from 0, and the rule it broke), the counts of `text_counts`
    over the whole original text, lost (share of the words in removed lines),
    base_failed (fewer than `fewest_words` words, or more than `most_repeated`
    percent of them in repeated phrases) and kept (base_failed is false and at
    most `most_lost` of the words are lost).

    A null text counts as empty, and an empty one has base_failed true. Lines
    without a word are never removed. Each row is judged alone, so repeated
    rows and ids get the same answer; an empty table gives no rows.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            counts = text_counts(batch.column(1))
            texts, removed, lost = zip(*(split_lines(text or "") for text in batch.column(1).to_pylist()))
            failed = (counts[0] < fewest_words) | (100 * counts[4] > most_repeated * counts[0])
            kept = ~failed & (np.array(lost) <= most_lost)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.struct({"line": pa.int32(), "rule": pa.string()}))),
                 *(pa.array(c.astype(np.int64)) for c in counts), pa.array(lost, pa.float64()), pa.array(failed), pa.array(kept)],
                names=["doc_id", "text", "removed", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost",
                       "base_failed", "kept"])

    return python_ready(docs).select("doc_id", "text").mapInArrow(clean, SCHEMA)
