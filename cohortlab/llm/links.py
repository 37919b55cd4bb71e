"""Links between similar texts: exact verification inside loose clusters, and connected components.

Candidates from sketches only have to bring texts that may be linked into one
cluster. Inside a cluster, full shingle sets decide. Tasks return a spanning
forest of the links they find instead of all pairs, which is all that the
components need.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.common import power_of_two, stored

# Members and shingles that one side of a comparison holds on average.
BLOCK_MEMBERS = 1000
BLOCK_SHINGLES = 1_500_000
# A side of a join up to this size is sent to all executors instead of shuffling the other side.
BROADCAST_BYTES = 32_000_000


class Forest:
    """Union-find over positions 0 to n - 1; remembers only links that joined two trees."""

    def __init__(self, n: int):
        self.parent = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def roots(self, at: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return self.parent[at]
            self.parent = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = self.roots(a) != self.roots(b)
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            self.join(x, y)

    def join(self, x: int, y: int) -> None:
        p, q = self._find(x), self._find(y)
        if p != q:
            self.parent[max(p, q)] = min(p, q)
            self.links.append((x, y))

    @classmethod
    def spanning(cls, n: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        """Links that hold the same positions together as all pairs (a, b)."""
        forest = cls(n)
        for at in range(0, len(a), 4 * n):
            forest.link(a[at:at + 4 * n], b[at:at + 4 * n])
        return forest.links

    def _find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def edges(self, nodes: np.ndarray) -> pa.Table:
        pairs = np.array(self.links, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})


def join_checked(large: DataFrame, small: DataFrame, on: list[str], row_bytes: int, how: str = "inner") -> DataFrame:
    """Join, sending `small` to all executors only if its counted size allows it; otherwise both sides are shuffled."""
    return large.join(F.broadcast(small) if small.count() * row_bytes <= BROADCAST_BYTES else small, on, how)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) can reach: columns node and component.

    In every round each node moves to its smallest neighbour and links follow,
    until none is left. Nodes without an edge to another node are left out.
    """
    edges = stored(edges.where("a <> b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")))
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = stored(labels)
        from_a, from_b = (moves.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        edges = stored(edges.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if labels is None else labels


def _shared(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0/1 matrices over a part of the shingles at a time."""
    members = len(starts) - 1
    owner = np.repeat(np.arange(members), np.diff(starts))
    _, column, times = np.unique(sets, return_inverse=True, return_counts=True)
    useful = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column = owner[useful], number[column[useful]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out, width = np.zeros((members, members), np.float32), max(256, 8_000_000 // max(members, 1))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((members, min(width, int(column[b - 1]) - low + 1)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out


def in_blocks(members: DataFrame) -> DataFrame:
    """Which texts of loose clusters meet in which comparison and task.

    `members` has cluster, node and size (shingles, about). Its rows come back
    with `pair`, a number of the comparison, and `task`. A small cluster is one
    comparison, and many of them share a task; a large one is cut into blocks,
    and every two blocks meet in a task of their own. Lone members are left out.
    """
    sizes = stored(members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("size").alias("shingles")).where("n > 1"))
    tasks = power_of_two((sizes.agg(F.sum("shingles")).first()[0] or 0) / BLOCK_SHINGLES)
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES, F.lit(1))).cast("int")
    rows = members.join(sizes.select("cluster", blocks.alias("blocks")), "cluster")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))
    task = F.when(F.col("blocks") == 1, F.pmod(pair, F.lit(tasks))).otherwise(pair)
    return rows.withColumn("pair", pair).withColumn("task", task).drop("own", "other", "blocks")


def exact_links(texts: DataFrame, shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], percent: int) -> DataFrame:
    """Links (a, b) that span all pairs of a comparison with 100 * intersection >= percent * union.

    `texts` has task, pair, node and text.
    """

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("pair")
        nodes, pairs = group["node"].to_numpy(), group["pair"].to_numpy()
        sets, starts = shingles(group["text"])
        forest = Forest(len(nodes))
        cuts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if high - low == 2:
                one, middle, two = starts[low:high + 1]
                n = len(np.intersect1d(sets[one:middle], sets[middle:two], assume_unique=True))
                if n and 100 * n >= percent * (two - one - n):
                    forest.join(low, low + 1)
            elif high - low > 2:
                own = starts[low:high + 1]
                inter, size = _shared(sets[own[0]:own[-1]], own - own[0]), np.diff(own)
                a, b = np.nonzero(np.triu(100 * inter >= percent * (size[:, None] + size - inter), 1) & (inter > 0))
                for x, y in Forest.spanning(high - low, a, b):
                    forest.join(low + x, low + y)
        return forest.edges(nodes)

    return texts.select("task", "pair", "node", "text").groupBy("task").applyInArrow(link, "a long, b long")
