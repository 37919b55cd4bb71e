"""Near-duplicate documents by an LSH forest, with every link confirmed on full shingle sets.

Each tree of the forest sorts all documents by its own sequence of minimum
hashes. Documents next to each other in that order share the longest prefixes.
A document is compared with its neighbours as far as they share a prefix of a
few hashes with it, nearest ones first. Where many documents share that prefix,
those that a longer prefix has brought together by then count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.common import mix, python_ready, row_key, shingle_sets, stored, text_slices
from cohortlab.llm.links import connected_components, exact_links, in_blocks, join_checked
from cohortlab.llm.regions import FOUND, loose_clusters, near_in_order, two_bits

TREES, DEPTH, SHARED = 16, 8, 3
NEIGHBOURS = 2048
ROWS_PER_TASK = 100_000
# Documents in one cluster must look at least this similar; links need 0.8.
LOOSE = 0.6
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def minimum_hashes(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash of each set in every order; 0 for an empty set."""
    out = np.zeros((len(starts) - 1, len(_FACTORS)), np.uint16)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        for k, factor in enumerate(_FACTORS):
            out[full, k] = np.minimum.reduceat(sets * factor, starts[full]) * _FACTORS[0] >> np.uint64(48)
    return out


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: its id, its key, its set's size and hash, and its minimum hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                sets, starts = shingle_sets(part.column(2), size)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
                node, n = mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64), np.diff(starts)
                hashes = minimum_hashes(sets, starts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n), pa.array(node, mask=n == 0), pa.array([h.tobytes() for h in hashes], pa.binary())],
                    names=["doc_id", "key", "n_shingles", "node", "hashes"])

    rows = python_ready(docs).select("doc_id", row_key().alias("key"), "text")
    return stored(rows.mapInArrow(sketch, "doc_id long, key long, n_shingles long, node long, hashes binary"))


def _loose_clusters(sets: DataFrame) -> DataFrame:
    """Clusters of sets (node, hashes) that may be linked: columns node and cluster."""

    def in_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, TREES * DEPTH)
            sketch = [x.tobytes() for x in two_bits(hashes)]
            for tree in range(TREES):
                label = hashes[:, tree * DEPTH:(tree + 1) * DEPTH]
                region = np.full(len(label), tree, np.int64)
                for k in range(SHARED):
                    region = region << 16 | label[:, k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region), pa.array([x.tobytes() for x in label[:, SHARED:].byteswap()], pa.binary()), batch.column(0), pa.array(sketch, pa.binary())],
                    names=["region", "label", "node", "sketch"])

    def words(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            region = table["region"].to_numpy()
            yield from near_in_order(region, table["node"].to_numpy(), words(table), LOOSE, NEIGHBOURS, (region[0], region[-1]))

    rows = sets.mapInArrow(in_trees, "region long, label binary, node long, sketch binary")
    tasks = max(1, sets.count() * TREES // ROWS_PER_TASK)
    # the node takes part in the order, so that equal labels can lie in several tasks
    found = (rows.repartitionByRange(tasks, "region", "label", "node").sortWithinPartitions("region", "label", "node")
             .mapInArrow(neighbours, FOUND))
    return loose_clusters(found, rows.select("region", "node", "sketch"), LOOSE, words)


def near_document_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of similar texts hold together.

    A document's set are its distinct shingles of `size` words, with A-Z in
    lower case; a text of fewer words has its word sequence as its only one. Two
    documents are linked if 100 * intersection >= `percent` * union of their
    sets. Returns one row per document: doc_id, key (a hash of id and
    text), n_shingles, component_id (the smallest id that links reach from it,
    its own included), kept (whether that is its own id) and group (a number of
    the group, null without words).

    A text that is null, empty or without words has an empty set and is linked
    with nothing. Rows without id join groups, but never name one: a group
    without any id has a null component_id, and such rows have kept = null.
    Repeated rows get equal results. An empty table gives no rows.
    """
    sketched = _sketched(docs, size)
    rows = sketched.where("node IS NOT NULL")
    sets = stored(rows.groupBy("node").agg(F.min("key").alias("key"), F.min("doc_id").alias("doc_id"),
                                           F.first("n_shingles").alias("size"), F.first("hashes").alias("hashes")))
    clusters = _loose_clusters(sets.select("node", "hashes"))
    members = stored(in_blocks(sets.join(clusters, "node").select("cluster", "node", "size", "key")))
    texts = join_checked(docs.select(row_key().alias("key"), "text"), members, ["key"], 48)
    links = exact_links(texts, lambda text: shingle_sets(text, size), percent)
    groups = connected_components(links).withColumnRenamed("component", "group")
    named = sets.select("node", "doc_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    names = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "group").select("node", "group", "component_id")
    return (sketched.join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "key", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "group"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs`, with all their columns, but only one of each group of near-duplicates.

    The row of the smallest id stays, or any one if no row of the group has an
    id. Rows without words stay, repeated rows of them once.
    """
    groups = near_document_groups(docs, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    stay = (groups.groupBy(F.coalesce("group", "key").alias("of")).agg(first.alias("first"))
            .select(F.col("first.key").alias("kept_key")))
    # whole rows in one column, so that no name of theirs can clash
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("kept_key"))
    return keyed.join(stay, "kept_key", "left_semi").dropDuplicates(["kept_key"]).select("row.*")
