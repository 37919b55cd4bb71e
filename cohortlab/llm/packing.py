"""Fixed-length token sequences cut from the whole corpus as if it were one text.

Pass one tokenizes every partition and stores its tokens with a running count.
The totals of the partitions, summed up in order, place every document in one
global stream; pass two cuts that stream at multiples of the sequence length.

`packed_pieces` lists every document's share of every sequence. `packed_sequences`
returns the sequences themselves: those that lie within a block of stored tokens
are cut out where they stand, and only the ends of blocks are brought together.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import python_ready, stored, text_slices

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The vocabulary's own marker between texts; a text that holds it keeps it as one token, numbered after all others.
MARKER = "<|endoftext|>"


class TextTokens:
    """Token ids of whole texts; texts hold too many different words for it to pay to remember those of each."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.marker = np.uint32(len(ranks))

    def encode(self, text: str) -> np.ndarray:
        if MARKER in text:
            first, *rest = map(self.encode, text.split(MARKER))
            return np.concatenate([first, *(ids for part in rest for ids in ([self.marker], part))]).astype(np.uint32)
        return np.frombuffer(array("I", self.encoder.encode_ordinary(text)), "<u4")


@lru_cache(1)
def text_tokens(path: str) -> TextTokens:
    return TextTokens(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized(docs: DataFrame, vocabulary: str, end_token: int = 0) -> DataFrame:
    """Token ids of every whole text, closed by `end_token`, stored with their place in their partition.

    Columns: doc_id, ids, part (the partition), start and stop (tokens of the
    partition before the document and up to its end). Null and empty texts have the end token only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, start = text_tokens(vocabulary), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            ids = [np.append(tokens.encode(text or ""), np.uint32(end_token)) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends.astype(np.int32), flat),
                 pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends[:-1]), pa.array(start + ends[1:])],
                names=["doc_id", "ids", "part", "start", "stop"])
            start += int(ends[-1])

    python_ready(docs)
    return stored(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, part int, start long, stop long"))


def in_one_stream(tokens: DataFrame) -> DataFrame:
    """Stored tokens with `at`, the number of tokens before each row in the stream of all partitions."""
    # one row per partition of the input: small however long the texts are
    totals = tokens.groupBy("part").agg(F.max("stop").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return tokens.join(F.broadcast(totals), "part").withColumn("at", F.col("before") + F.col("start"))


def packed_pieces(docs: DataFrame, length: int = 1024, vocabulary: str | None = None, end_token: int = 0) -> DataFrame:
    """Cut all tokens of `docs` into sequences of `length` tokens and return the pieces.

    One row per piece of a document in a sequence: doc_id, start (tokens of the
    document before the piece), doc_tokens (all of them, the end token
    included), sequence_id, offset (tokens of the sequence before the piece)
    and ids. Only the last sequence is shorter than `length`.

    A null or empty text is a document of one end token. Repeated rows and null
    ids are documents like any other. An empty table gives no rows.
    `vocabulary` is a file of byte tokens and their ranks, by default
    ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.
    """
    tokens = tokenized(docs, vocabulary or default_vocabulary(), end_token)
    placed = in_one_stream(tokens).select("doc_id", "ids", "at")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, at = batch.column(1), batch.column(2).to_numpy()
            ends = lists.offsets.to_numpy().astype(np.int64)
            flat, ends = lists.values.to_numpy()[ends[0]:ends[-1]], ends - ends[0]
            sizes = np.diff(ends)
            first = at // length
            n = (at + sizes - 1) // length - first + 1
            doc = np.repeat(np.arange(len(n)), n)
            sequence = first[doc] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = np.maximum(sequence * length - at[doc], 0)
            cuts = np.append(ends[doc] + start, ends[-1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(sizes[doc]), pa.array(sequence),
                 pa.array(at[doc] + start - sequence * length), pa.ListArray.from_arrays(cuts, flat)],
                names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids array<int>")


def token_blocks(docs: DataFrame, vocabulary: str, end_token: int, length: int) -> DataFrame:
    """Tokens of about half a megabyte of text in each row, stored with their place in their partition.

    Columns: part, start and stop (tokens of the partition before the block and
    up to its end), doc_ids and ends (its documents, and the tokens up to the
    end of each), ids, and first and last (up to `length` ids of either end).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, start = text_tokens(vocabulary), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            ids = [np.append(tokens.encode(text or ""), np.uint32(end_token)) for text in batch.column(1).to_pylist()]
            ends, flat = np.cumsum([*map(len, ids)]), np.concatenate(ids).astype(np.int32)
            row = {"part": pa.array([part], pa.int32()), "start": pa.array([start]), "stop": pa.array([start + len(flat)]),
                   "doc_ids": one_list(batch.column(0)), "ends": one_list(pa.array(ends)), "ids": one_list(pa.array(flat)),
                   "first": one_list(pa.array(flat[:length])), "last": one_list(pa.array(flat[-length:]))}
            yield pa.RecordBatch.from_pydict(row)
            start += len(flat)

    schema = ("part int, start long, stop long, doc_ids array<long>, ends array<long>, ids array<int>, first array<int>,"
              " last array<int>")
    # readers load whole row groups of such long rows, so these stay small
    return stored(python_ready(docs).select("doc_id", "text").mapInArrow(encode, schema), **{"parquet.block.size": 8 << 20})


def one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed_sequences(docs: DataFrame, length: int = 1024, vocabulary: str | None = None, end_token: int = 0) -> DataFrame:
    """All tokens of `docs` as sequences of `length` tokens: sequence_id, tokens, doc_ids and ids.

    doc_ids names the documents whose tokens a sequence holds, in order. Only
    the last sequence is shorter than `length`. Null and empty texts are
    documents of one end token, repeated rows and null ids are documents like any
    other, and an empty table gives no rows. `vocabulary` is as in `packed_pieces`.
    """
    blocks = in_one_stream(token_blocks(docs, vocabulary or default_vocabulary(), end_token, length))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, doc_ids, ends, ids in zip(*(batch.column(i) for i in range(4))):
                ids, ends = ids.values, ends.values.to_numpy()
                starts = np.arange(-at.as_py() % length, len(ids) - length + 1, length)
                if len(starts):
                    first, last = np.searchsorted(ends, starts, side="right"), np.searchsorted(ends, starts + length)
                    docs_of = pa.ListArray.from_arrays(np.append(0, np.cumsum(last - first + 1)).astype(np.int32),
                                                       doc_ids.values.take(pa.array(np.concatenate(list(map(np.arange, first, last + 1))))))
                    cuts = np.append(starts, starts[-1] + length).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array((at.as_py() + starts) // length), docs_of, pa.ListArray.from_arrays(cuts, ids)],
                                                     names=["sequence_id", "doc_ids", "ids"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                size, ends = r["stop"] - r["start"], np.array(r["ends"])
                head = min(-r["at"] % length, size)
                tail = (size - head) % length
                for low, ids in ((0, r["first"][:head]), (size - tail, r["last"][len(r["last"]) - tail:])):
                    if ids:
                        first, last = np.searchsorted(ends, low, side="right"), np.searchsorted(ends, low + len(ids))
                        rows.append({"sequence_id": (r["at"] + low) // length, "offset": (r["at"] + low) % length,
                                     "doc_ids": r["doc_ids"][first:last + 1], "ids": ids})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"sequence_id": pa.int64(), "offset": pa.int64(),
                                                              "doc_ids": pa.list_(pa.int64()), "ids": pa.list_(pa.int32())}))

    inner = blocks.select("at", "doc_ids", "ends", "ids").mapInArrow(whole, "sequence_id long, doc_ids array<long>, ids array<int>")
    outer = (blocks.select("start", "stop", "at", "doc_ids", "ends", "first", "last")
             .mapInArrow(edges, "sequence_id long, offset long, doc_ids array<long>, ids array<int>")
             .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_ids"))).alias("pieces"))
             .select("sequence_id", F.flatten("pieces.doc_ids").alias("doc_ids"), F.flatten("pieces.ids").alias("ids")))
    return inner.unionByName(outer).select("sequence_id", F.size("ids").alias("tokens"), "doc_ids", "ids")
