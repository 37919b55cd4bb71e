"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at a
character; dynamic programming keeps the best score and the number of pieces
up to there. Words repeat, so each is worked out once per task.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.common import python_ready

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000


class PieceCounter(dict):
    """Number of pieces in the best segmentation of a word, for pieces with scores.

    The best segmentation has the highest sum of scores. Of equal sums at a
    character, the one whose last piece is longest stays. A character that no
    piece of its own covers may stand alone as unknown at the lowest score less
    a penalty; it is spelled in bytes where the vocabulary has byte pieces, and
    neighbouring unknown characters are one piece where it has none.
    """

    def __init__(self, pieces: dict[str, float], bytes_for_unknown: bool):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.spell = bytes_for_unknown
        # words can be cut off before a blank only if no piece runs across one
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.pieces(SPACE + word)
        return n

    def pieces(self, text: str) -> int:
        """Pieces of a text whose blanks are already marks, by one pass of dynamic programming."""
        # typed arrays, since a text with double blanks is one piece of work however long it is
        best, count, lone = array("d", bytes(8 * len(text) + 8)), array("q", bytes(8 * len(text) + 8)), bytearray(len(text) + 1)
        matches = self.automaton.iter(text)
        last, match = next(matches, (-1, None))
        for end in range(1, len(text) + 1):
            top, of, alone = None, 0, False
            here = []
            while last == end - 1:
                here.append(match)
                last, match = next(matches, (-1, None))
            for length, score in sorted(here, reverse=True):
                score += best[end - length]
                if top is None or score > top:
                    top, of, alone = score, count[end - length] + 1, False
            char = text[end - 1]
            if char not in self.single:
                score = best[end - 1] + self.unknown
                if top is None or score > top:
                    more = len(char.encode("utf-8", "replace")) if self.spell else int(not lone[end - 1])
                    top, of, alone = score, count[end - 1] + more, True
            best[end], count[end], lone[end] = top, of, alone
        return count[-1]

    def tokens(self, text: str) -> int:
        """Pieces of a text with a blank put before it, as the tokenizer does; an empty text has none."""
        if not text:
            return 0
        if not self.words_apart or "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return self.pieces(SPACE + text.replace(" ", SPACE))
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(1)
def piece_counter(model: str) -> PieceCounter:
    """A counter for the pieces and scores of a sentencepiece model file.

    Control and unknown pieces are never matched in a text, byte pieces only
    spell unknown characters.
    """
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(vocabulary.get_piece_size())
    pieces = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in ids
              if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))}
    return PieceCounter(pieces, any(vocabulary.is_byte(i) for i in ids))


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Tokens of every whole text under a unigram vocabulary: doc_id, n_chars and n_tokens (long).

    A null text counts as empty and has no tokens. Each row stands for itself,
    so repeated rows are counted one by one; an empty table gives no rows.
    `model` is a sentencepiece file whose pieces and scores form the unigram
    vocabulary, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, texts)), pa.int64()), pa.array(list(map(counter.tokens, texts)), pa.int64())],
                names=["doc_id", "n_chars", "n_tokens"])

    return python_ready(docs).select("doc_id", "text").mapInArrow(count, "doc_id long, n_chars long, n_tokens long")
