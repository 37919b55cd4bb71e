"""Loose clusters of similar sketches: every pair within a region is compared, however many rows the region has.

A region holds rows that share a key, for example a prefix of minimum hashes.
Sorted rows are first compared with the next ones of their region, which brings
nearly all similar rows together. Regions that have more rows than that, or lie
in several tasks, are then compared in full, but only between different
clusters: a region that is one cluster by now, as large groups of copies are,
takes no more work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.common import stored
from cohortlab.llm.links import Forest, connected_components, join_checked

FOUND = "a long, b long, region long"
BLOCK_ROWS = 2048
_PAIRS = np.uint64(0x5555555555555555)


def two_bits(values: np.ndarray) -> np.ndarray:
    """The lowest two bits of each row's values, 32 values to a word."""
    bits = (values & 3).astype(np.uint64).reshape(len(values), -1, 32)
    return (bits << (2 * np.arange(32, dtype=np.uint64))).sum(2, dtype=np.uint64)


def looks_similar(a: np.ndarray, b: np.ndarray, loose: float) -> np.ndarray:
    """Whether two-bit sketches agree as often as sets of that similarity do; a quarter agree by chance."""
    x = a ^ b
    differ = np.bitwise_count((x | x >> np.uint64(1)) & _PAIRS).sum(1, dtype=np.int64)
    return differ <= 0.75 * (1 - loose) * 32 * a.shape[1]


def near_in_order(region: np.ndarray, node: np.ndarray, sketch: np.ndarray, loose: float, reach: int,
                  ends: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between similar rows at most `reach` places apart in their region, for the sorted rows of a task.

    Regions that may hold more links follow by number: twice if they have more
    rows than that, and once for each of `ends`, the task's first and last region,
    which may go on in other tasks.
    """
    forest, left = Forest(len(region)), np.arange(len(region))
    for step in range(1, reach + 1):
        left = left[left + step < len(region)]
        left = left[region[left] == region[left + step]]
        if not len(left):
            break
        close = left[looks_similar(sketch[left], sketch[left + step], loose)]
        forest.link(close, close + step)
    far = np.arange(max(0, len(region) - reach - 1))
    crowded = np.unique(region[far][region[far] == region[far + reach + 1]])
    rest = np.concatenate([crowded, crowded, np.unique(np.array(ends, np.int64))])
    links = forest.edges(node)
    yield from links.append_column("region", pa.nulls(len(links), pa.int64())).to_batches()
    yield pa.RecordBatch.from_arrays([pa.nulls(len(rest), pa.int64()), pa.nulls(len(rest), pa.int64()), pa.array(rest)], names=["a", "b", "region"])


def _block_pairs(members: DataFrame) -> DataFrame:
    """`members` once for each comparison they take part in, with its number `pair` and their `side` of it.

    In every region, a cluster of more than a block has blocks of its own, which
    never meet each other; the rows of smaller clusters share blocks.
    """
    sizes = members.groupBy("region", "cluster").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("large", F.col("n") > BLOCK_ROWS)
    sizes = stored(sizes.withColumn("of", F.when(F.col("large"), F.col("cluster")).otherwise(0)))
    several = sizes.groupBy("region").agg(F.count("*").alias("clusters")).where("clusters > 1").select("region")
    parts = stored(sizes.join(several, "region").groupBy("region", "large", "of")
                   .agg(F.ceil(F.sum("n") / BLOCK_ROWS).cast("int").alias("parts")))
    block = F.xxhash64("region", "large", "of", "part").alias("block")
    blocks = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("region", "large", "of", block)
    one, two = (blocks.select("region", *[F.col(c).alias(f"{c}_{s}") for c in ("large", "of", "block")]) for s in "ab")
    # the blocks of one large cluster have nothing to find among themselves
    met = one.join(two, "region").where("block_a <= block_b AND NOT (large_a AND large_b AND of_a = of_b)")
    met = met.withColumn("pair", F.xxhash64("block_a", "block_b"))
    sides = met.select(F.col("block_a").alias("block"), "pair", F.lit(0).alias("side")).unionByName(
        met.where("block_a < block_b").select(F.col("block_b").alias("block"), "pair", F.lit(1).alias("side")))
    placed = (members.join(sizes.select("region", "cluster", "large", "of"), ["region", "cluster"])
              .join(parts, ["region", "large", "of"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))
    return placed.select(block, "node", "cluster", "sketch").join(sides, "block").drop("block")


def loose_clusters(found: DataFrame, rows: DataFrame, loose: float, words: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Clusters that links between all similar rows of all regions hold together: columns node and cluster.

    `found` comes from `near_in_order`. `rows` has region, node and sketch, and is only
    read for regions that are not finished yet; `words` turns a table's sketches
    into a matrix. Rows without a link are left out.
    """
    found = stored(found)
    clusters = connected_components(found.where("region IS NULL").select("a", "b"))
    crowded = stored(found.where("region IS NOT NULL").groupBy("region").count().where("count > 1").select("region"))
    if crowded.isEmpty():
        return clusters.withColumnRenamed("component", "cluster")
    members = join_checked(rows, crowded, ["region"], 16).join(clusters, "node", "left")
    members = stored(members.select("region", "node", F.coalesce("component", "node").alias("cluster"), "sketch"))

    def compare(group: pa.Table) -> pa.Table:
        names, cluster = np.unique(group["cluster"].to_numpy(), return_inverse=True)
        sketch, side = words(group), group["side"].to_numpy()
        here = np.flatnonzero(side == 0)
        there = np.flatnonzero(side == 1) if side.any() else here
        forest = Forest(len(names))
        for i in here:
            close = cluster[there[looks_similar(sketch[i:i + 1], sketch[there], loose)]]
            close = np.unique(close[close != cluster[i]])
            if len(close):
                forest.link(np.full(len(close), cluster[i]), close)
        return forest.edges(names)

    more = stored(_block_pairs(members).groupBy("pair").applyInArrow(compare, "a long, b long"))
    if not more.isEmpty():
        known = clusters.select(F.col("node").alias("a"), F.col("component").alias("b"))
        clusters = connected_components(known.unionByName(more))
    return clusters.withColumnRenamed("component", "cluster")
