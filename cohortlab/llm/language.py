"""Language identification by averaged embeddings of hashed subwords.

A text is the average of the embeddings of its character 3- and 4-grams; a
linear softmax on that average gives the language. Embedding and softmax are
linear, so prediction needs one table of scores per subword and language.

The softmax always prefers some language, also for texts in none that it knows.
A prediction therefore counts only if the text's subwords are common in the
predicted language, and if its probability is not unusually low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.characters import codes, gram_hashes
from cohortlab.llm.common import python_ready, text_chunks, text_slices

SUBWORDS = 1 << 14
SIZES = (3, 4)
UNKNOWN = "und"


def subwords(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subword number and text number of every letter n-gram, one n at a time."""
    chars, ends = codes(texts, digits=False)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends))
    for size in SIZES:
        grams = (gram_hashes(chars, size) >> np.uint64(50)).astype(np.int32)
        first, last = owner[:len(grams)], owner[size - 1:]
        inside = (first == last) & (chars[:len(grams)] + chars[size - 1:] > 0)
        yield grams[inside], first[inside]


@dataclass
class LanguageModel:
    """Scores of each subword for each language, with what calibration has set.

    `common` holds the logarithm of how much more frequent a subword is in a
    language than among all possible ones; its mean over a text says how well
    the text fits the language.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float
    common: np.ndarray
    least_common: float = -np.inf

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, or -1 for texts without a letter, its calibrated probability, and whether it is accepted."""
        parts = [self._predict(some) for _, some in text_chunks(texts)] or [self._predict([])]
        return tuple(map(np.concatenate, zip(*parts)))

    def _predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        common = np.zeros_like(total)
        for grams, owner in subwords(texts):
            count += np.bincount(owner, minlength=len(texts))
            for j in range(len(self.languages)):
                total[:, j] += np.bincount(owner, self.scores[grams, j], len(texts))
                common[:, j] += np.bincount(owner, self.common[grams, j], len(texts))
        chars, ends = codes(texts, digits=False)
        before = np.concatenate([[0], np.cumsum(chars > 0)])
        lettered = before[ends[1:]] > before[ends[:-1]]
        chance = softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)
        best = chance.argmax(1) if self.languages else np.zeros(len(texts), int)
        known = lettered & bool(self.languages)
        score = np.where(known, chance.max(1, initial=0), 0.0)
        fit = common[np.arange(len(texts)), best] / np.maximum(count, 1) if self.languages else score
        return np.where(known, best, -1), score, known & (score >= self.threshold) & (fit >= self.least_common)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True, initial=-np.inf)) if logits.size else logits
    return e / e.sum(1, keepdims=True)


def _features(rows: DataFrame) -> DataFrame:
    """Subword counts of every whole text: at most one entry per subword, however long the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            texts = batch.column(1).to_pylist()
            found = [(g.astype(np.int64) + o.astype(np.int64) * SUBWORDS) for g, o in subwords(texts)]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(keys // SUBWORDS, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, (keys % SUBWORDS).astype(np.int32)),
                 pa.ListArray.from_arrays(ends, counts.astype(np.int32))], names=["lang", "subwords", "counts"])

    return rows.select("lang", "text").mapInArrow(count, "lang string, subwords array<int>, counts array<int>")


def fit_language_model(labelled: DataFrame, per_language: int = 1000, dimensions: int = 16, epochs: int = 12,
                       rate: float = 4.0, seed: int = 5) -> LanguageModel:
    """Fit the model on about `per_language` rows of each `lang`, picked by a hash of their id.

    Four fifths of the sample train the embeddings by stochastic gradient
    descent. The rest sets the temperature of the probabilities and, from its
    right answers, two limits of rejection: their smallest probability, at most
    1/2 as the smallest of a few is too large, and the middle between the texts'
    mean fit with their own language and that with the best of all others. With
    a single language, it is five standard deviations under the mean fit. Rows
    without text or language are left out; without any row left, the model
    knows no language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SUBWORDS, 0)), np.zeros(0), 1.0, 0.5, np.zeros((SUBWORDS, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1e6
    table = _features(python_ready(rows).where(draw < share[F.col("lang")])).toArrow()
    rng = np.random.default_rng(seed)
    y = np.array([languages.index(x) for x in table["lang"].to_pylist()], int)
    # flat arrays take a small part of the memory that lists of numbers take
    grams, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("subwords", "counts"))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(table["subwords"]).to_numpy(), dtype=np.int64)])
    del table

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), SUBWORDS), np.float32)
        for i, r in enumerate(rows):
            own = slice(ends[r], ends[r + 1])
            x[i, grams[own]] = counts[own].astype(np.float32) / max(int(counts[own].sum()), 1)
        return x

    order = rng.permutation(len(y))
    train, held = order[len(y) // 5:], order[:len(y) // 5]
    embed = rng.normal(0, 0.1, (SUBWORDS, dimensions)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(train)
        for at in range(0, len(train), 32):
            some = train[at:at + 32]
            x = dense(some)
            hidden = x @ embed
            error = softmax(hidden @ out + bias).astype(np.float32)
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            back = x.T @ (error @ out.T)
            out -= step * hidden.T @ error
            bias -= 0.1 * step * error.sum(0)
            embed -= step * SUBWORDS**0.5 * back
    shares = np.full((SUBWORDS, len(languages)), 1e-3 / SUBWORDS)
    for i in range(0, len(train), 256):
        some = train[i:i + 256]
        shares += dense(some).T @ np.eye(len(languages))[y[some]] / np.maximum(np.bincount(y[train], minlength=len(languages)), 1)
    model = LanguageModel(languages, embed @ out, bias, 1.0, 0.5, np.log(shares * SUBWORDS))
    if len(held):
        logits = np.concatenate([dense(held[i:i + 256]) @ model.scores + bias for i in range(0, len(held), 256)])
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        chance = softmax(logits / model.temperature)
        right = chance.argmax(1) == y[held]
        if right.any():
            model.threshold = float(min(0.5, chance.max(1)[right].min()))
            fit = np.concatenate([dense(held[i:i + 256]) @ model.common for i in range(0, len(held), 256)])[right]
            theirs = np.eye(len(languages), dtype=bool)[y[held][right]]
            others = np.where(theirs, -np.inf, fit).max(1)
            own = fit[theirs]
            model.least_common = float((own.mean() + others.mean()) / 2 if len(languages) > 1 else own.mean() - 5 * own.std())
    return model


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score and accepted.

    `score` is the calibrated probability of `lang_pred`; `accepted` is false if
    the text seems to be in no language that the model knows. A text that is null or has no letter is
    ``und`` with score 0 and not accepted. Each row stands for itself; an empty
    table gives no rows.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, accepted = model.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                names=["doc_id", "lang_pred", "score", "accepted"])

    return python_ready(docs).select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` whose text the model accepts, with all their columns.

    Null texts and texts without a letter are dropped, repeated rows stay
    repeated, and an empty table stays empty.
    """

    @F.pandas_udf("boolean")
    def accepted(text):
        import pandas as pd

        return pd.Series(model.predict(text.tolist())[2])

    return python_ready(docs).where(accepted("text"))
