"""Exact top-k inner products, with vectors grouped by length so that most products are never computed.

The score of a query q and a vector v is |q| |v| cos(q, v), so a vector can
only reach the query's k-th best score t if cos(q, v) >= t / (|q| |v|). Blocks
of vectors of similar length give one such bound for each query:

* above 1, the whole block is out (length pruning);
* near 1, vectors must also agree with the query on its largest coordinate
  (coordinate pruning);
* otherwise all vectors of the block are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import python_ready, stored

BLOCK_ROWS = 2048
# From this cosine on, few enough vectors agree on a coordinate for the test to pay.
COORDINATE_COSINE = 0.6
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    rows = [np.asarray(v, np.int64) for v in column.to_numpy(zero_copy_only=False)]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where every sum is below 2**53."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    peak = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if peak < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best rows of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def _scored(q_ids: np.ndarray, q: np.ndarray, bounds: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's best vectors in a block.

    `bounds` holds a score that each query's k-th best vector is known to reach.
    """
    q_len, longest = np.sqrt((q.astype(float)**2).sum(1)), np.sqrt((v.astype(float)**2).sum(1)).max(initial=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(q_len * longest > 0, bounds / (q_len * longest), np.where(bounds > 0, np.inf, -np.inf))
    found = []
    plain = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(plain):
        scores = _products(q[plain], v)
        reach = scores >= bounds[plain, None]
        reach &= q_ids[plain, None] != ids[None, :]
        if v.shape[0] > 4 * k:  # a row's k-th best score here is a bound as well
            others = np.where(reach, scores, np.iinfo(np.int64).min)
            reach &= scores >= np.partition(others, -k, axis=1)[:, -k, None]
        row, col = np.nonzero(reach)
        found.append((q_ids[plain[row]], ids[col], scores[row, col]))
    if len(near := np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + SLACK))):
        unit = v / np.maximum(np.sqrt((v.astype(float)**2).sum(1)), 1)[:, None]
        for i in near:
            # with x and y one coordinate of two unit vectors, cos <= x y + sqrt((1 - x^2) (1 - y^2))
            at = int(np.abs(q[i, :v.shape[1]]).argmax()) if v.shape[1] else 0
            x, y = q[i, at] / q_len[i], unit[:, at]
            fits = x * y + np.sqrt(np.maximum((1 - x * x) * (1 - y * y), 0)) >= cosine[i] - 1e-6
            col = np.flatnonzero(fits & (ids != q_ids[i]))
            scores = _products(q[i:i + 1], v[col])[0]
            reach = scores >= bounds[i]
            found.append((np.full(reach.sum(), q_ids[i]), ids[col[reach]], scores[reach]))
    query, vector, score = (np.concatenate([np.zeros(0, np.int64), *[f[j] for f in found]]) for j in range(3))
    keep = _best(query, vector, score, k)
    return query[keep], vector[keep], score[keep]


def top_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The `k` vectors with the highest integer inner product for every query row.

    Components count as floor(scale * x). `queries` is a condition on the rows:
    those that meet it are searched for among all others. Returns query_id,
    rank (int, from 1), vec_id and score (long), ties to the smaller vec_id;
    fewer than `k` rows where there are fewer other vectors.

    Left out are rows whose id or vector is null, vectors with a component that
    is null or not finite, and vectors whose squared length exceeds a long.
    Shorter vectors are filled up with zeros. Of several rows with one id, the
    smallest vector counts. An empty table gives no rows.
    """
    x = F.col("v").cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    square = F.aggregate("v", F.lit(0.0), lambda s, c: s + F.pow(F.floor(c.cast("double") * scale).cast("double"), F.lit(2)))
    rows = (vectors.withColumn("asks", F.coalesce(queries, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), "asks")
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & usable)
            .withColumn("square", square).where(F.col("square") < 2.0**63)
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"), F.min("square").alias("square"))
            .select("id", F.transform("v", lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"), "asks",
                    F.sqrt("square").alias("length")))
    rows = stored(python_ready(rows))
    # a fixed number of the longest vectors gives every query a first bound
    longest = rows.orderBy(F.desc("length"), "id").limit(BLOCK_ROWS).select("id", "v").toArrow()
    seed_ids, seeds = longest["id"].to_numpy(), _matrix(longest["v"].combine_chunks())
    count = rows.count()
    blocks = max(1, count // BLOCK_ROWS)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q_ids, q = batch.column(0).to_numpy(), _matrix(batch.column(1))
            scores = _products(q, seeds)
            scores[q_ids[:, None] == seed_ids[None, :]] = np.iinfo(np.int64).min
            least = np.partition(scores, -k, axis=1)[:, -k] if len(seeds) >= k else np.full(len(q), np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=["id", "v", "length", "bound"])

    asked = rows.where("asks").select("id", "v", "length").mapInArrow(bound, "id long, v array<long>, length double, bound long")
    # vectors of similar length share a block; equal lengths are dealt out by id
    edges = sorted(set(rows.approxQuantile("length", [i / blocks for i in range(1, blocks)], 0.1 / blocks))) if blocks > 1 else []
    block = F.lit(0)
    if edges:
        block = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= F.col("length")))
    held = rows.select("id", "v", "length", block.alias("block"))
    sizes = held.groupBy("block").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    sizes = sizes.select("block", "longest", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts"))
    held = held.join(F.broadcast(sizes), "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # query blocks go to the vector blocks that some of their queries can reach
    reach = sizes.select(F.col("block").alias("to_block"), F.col("longest").alias("reach"), F.col("parts").alias("to_parts"))
    asked = asked.join(F.broadcast(reach), F.col("bound") <= F.col("length") * F.col("reach") * (1 + SLACK))
    asked = asked.withColumn("to_part", F.explode(F.sequence(F.lit(0), F.col("to_parts") - 1)))

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        v, ids = _matrix(pa.array(held["v"])), held["id"].to_numpy()
        out = []
        for at in range(0, len(asked), BLOCK_ROWS):
            some = asked.iloc[at:at + BLOCK_ROWS]
            out.append(_scored(some["id"].to_numpy(), _matrix(pa.array(some["v"])), some["bound"].to_numpy(), ids, v, k))
        return pd.DataFrame({name: np.concatenate([o[i] for o in out]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    found = (asked.groupBy("to_block", "to_part").cogroup(held.groupBy("block", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
