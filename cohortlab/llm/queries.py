"""The corpus operators over the tables of a folder, with production settings."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortlab.llm.common import text_bytes
from cohortlab.llm.contamination import benchmark_passages
from cohortlab.llm.credentials import PATTERNS, credential_spans
from cohortlab.llm.fill_middle import fill_in_middle, original_text
from cohortlab.llm.language import fit_language_model, predicted_languages
from cohortlab.llm.line_rules import without_bad_lines
from cohortlab.llm.near_documents import near_document_groups
from cohortlab.llm.near_lines import repeated_lines
from cohortlab.llm.neighbours import top_products
from cohortlab.llm.packing import packed_pieces
from cohortlab.llm.repeats import without_repeats
from cohortlab.llm.shards import mixed_shards
from cohortlab.llm.token_counts import token_counts
from cohortlab.llm.whitening import fit_whitening, whitened


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


@F.pandas_udf(LongType())
def _ids_crc32(ids):
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, as pieces with a checksum of their ids."""
    pieces = packed_pieces(documents(spark, folder), length=1024)
    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), _ids_crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    groups = near_document_groups(documents(spark, folder), size=4, percent=80)
    return groups.select("doc_id", F.col("n_shingles"), "component_id", "kept")


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus at least 80 % alike."""
    return repeated_lines(documents(spark, folder), percent=80).select("doc_id", "n_lines", "removed")


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a checksum of the pattern matches, and all spans."""
    found = credential_spans(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the quarter marked `held_out`."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return predicted_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words that occur earlier, with a checksum of the rest."""
    left = without_repeats(documents(spark, folder), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and the edits."""
    return benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts and equal mixture of sources."""
    docs = documents(spark, folder).select("doc_id", "source", (text_bytes() + 1).alias("size"),
                                           F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    dealt = mixed_shards(docs, 16, keep=("doc_id", "size", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return token_counts(documents(spark, folder))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every document and whether it is worth keeping after its bad lines are gone."""
    cleaned = without_bad_lines(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                          F.size("removed").cast("long").alias("n_removed_lines"), "lost")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first 32 principal components, one row per component, scaled to variance 1."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit_whitening(vectors, components=32)
    if model is None or not model.explained:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double,"
                                         " identity_error double")
    rows = whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                       F.col("deviation").cast("long").alias("deviation"), "whitened", explained[F.col("place")].alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def middle_filling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with checksums of the example and of the text rebuilt from it."""
    examples = fill_in_middle(documents(spark, folder))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
