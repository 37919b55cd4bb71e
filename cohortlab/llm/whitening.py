"""Whitening of vectors by principal components, from exact integers up to the last step.

Entries are first rounded down to multiples of a fixed step, so that sums over
any number of rows are whole numbers and do not depend on their order:

1. One pass over the vectors adds up the sums and products of all pairs of
   dimensions. With n rows they give n**2 times the covariance matrix, exactly.
2. Tasks work out the characteristic polynomial of that matrix modulo many
   primes, by reduction to Hessenberg form. The Chinese remainder theorem puts
   its coefficients together.
3. A covariance matrix has real eigenvalues only. For such a polynomial the sign
   changes of the coefficients of p(x + a) count the roots above a, so bisection
   isolates the largest roots with whole numbers alone.
4. Tasks solve (matrix - root) v = b twice per root, with 128 binary places or
   more, which leaves the vector that the matrix sends to zero: the component.
5. A second pass over the vectors projects each one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import python_ready

PLACES = 128  # binary places of the roots, against the sum of all of them
EXACT = 1 << 53  # whole numbers up to this one are exact as doubles


@dataclass
class Whitening:
    """A fitted whitening: rows used, sums per dimension, components as columns, and how well they whiten."""

    rows: int
    scale: int
    sums: np.ndarray
    components: np.ndarray
    roots: np.ndarray
    explained: list[float]
    identity_error: float


def whole_rows(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and floor(scale * entry) of vectors, for each length of vector that occurs."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = vectors.offsets.to_numpy()[:-1]
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield at, np.floor(scale * values[starts[at][:, None] + np.arange(length)]).astype(np.int64)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact Z'Z of whole numbers, where Z is `rows` with a column of ones before it."""
    z = np.column_stack([np.ones(len(rows), np.int64), rows])
    step = EXACT // max(1, int(np.abs(rows).max())) ** 2
    if step < 16:
        return z.T.astype(object) @ z.astype(object)
    total = np.zeros((z.shape[1],) * 2, object)
    for i in range(0, len(z), step):
        part = z[i:i + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def usable(vector: str) -> Column:
    """Whether a vector has entries, none of them null, infinite, no number or too large for a long."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < 2.0 ** 50)), F.lit(False))


def exact_products(vectors: DataFrame, vector: str, scale: int) -> np.ndarray | None:
    """Number of rows, sums and products of all dimensions as one matrix of Python integers.

    Only the totals reach the driver: their number depends on the length of the vectors alone.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in whole_rows(batch.column(0), scale):
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + products(rows)
        for length, total in totals.items():
            cells = total[np.triu_indices(length + 1)].tolist()
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(cells), pa.int32()), pa.array(range(len(cells)), pa.int32()),
                                              pa.array([str(c) for c in cells])], names=["length", "cell", "total"])

    parts = vectors.where(usable(vector)).select(vector).mapInArrow(add_up, "length int, cell int, total string")
    found = parts.groupBy("length", "cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    if not found:
        return None
    rows = {r["length"]: int(r["total"]) for r in found if r["cell"] == 0}
    length = max(rows, key=lambda size: (rows[size], -size))
    matrix = np.zeros((length + 1,) * 2, object)
    above = np.triu_indices(length + 1)
    for r in found:
        if r["length"] == length:
            i, j = above[0][r["cell"]], above[1][r["cell"]]
            matrix[i, j] = matrix[j, i] = int(r["total"])
    return matrix


def largest_primes(product: int) -> list[int]:
    """Primes below 2**31, from the largest, until their product exceeds `product`."""
    sieve = np.ones(46342, bool)
    for i in range(2, 216):
        sieve[i * i::i] = False
    small, found, candidate = np.flatnonzero(sieve)[2:], [], (1 << 31) - 1
    while product > 0:
        if (candidate % small).all():
            found.append(candidate)
            product //= candidate
        candidate -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, from x**0 up."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(1)) % prime
    # the polynomials of the leading blocks, each from those before it
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weights, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * path % prime
            path = path * int(h[i, i - 1]) % prime
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % prime).sum(0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), from the highest power down, of a matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # symmetric functions of non-negative roots are largest when all roots are equal
    primes = largest_primes(max(math.comb(size, k) * trace ** k // size ** k for k in range(size + 1)) + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(coefficients=[characteristic_modulo(matrix, p).tolist() for p in batch["prime"].tolist()])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    whole, sums = math.prod(primes), [0] * (size + 1)
    for row in table.mapInPandas(reduce, "prime long, coefficients array<long>").collect():
        rest = whole // row["prime"]
        weight = rest * pow(rest, -1, row["prime"])
        sums = [s + c * weight for s, c in zip(sums, reversed(row["coefficients"]))]
    # without negative roots, the coefficients take turns in sign
    return [(-1) ** i * ((-1) ** i * s % whole) for i, s in enumerate(sums)]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only are larger than `a`, counted as often as they occur."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += a * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], highest: int, wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots, rounded up to whole numbers, with the number of roots that each stands for.

    All roots must be real and none above `highest`. Roots count as one if no
    whole number lies between them. Stops at `wanted` roots.
    """
    found: list[tuple[int, int]] = []
    spans = [(0, highest, roots_above(polynomial, 0), 0)]
    while spans and sum(n for _, n in found) < wanted:
        low, high, above_low, above_high = spans.pop()
        inside = above_low - above_high
        if inside == 1:
            # beyond a single root, the polynomial keeps its sign up to the next one
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for c in polynomial:
                    value = value * middle + c
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if inside and high - low <= 1:
            found.append((high, inside))
        elif inside:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, count: int) -> list[np.ndarray]:
    """Unit vectors that a nearly singular matrix of large whole numbers sends closest to zero.

    Inverse iteration: a solution of matrix * v = b points almost only along
    these vectors, whatever b is, and solving again with v removes the rest.
    """
    size, places = len(matrix), PLACES + 64
    upper, order, factors = matrix.copy(), np.arange(size), np.zeros((size, size), object)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(upper[k + i, k]))
        for rows in (upper, order, factors):
            rows[[k, pivot]] = rows[[pivot, k]]
        upper[k, k] = upper[k, k] or 1
        factors[k + 1:, k] = (upper[k + 1:, k] << places) // upper[k, k]
        upper[k + 1:, k:] -= factors[k + 1:, k, None] * upper[k, k:] >> places
    found: list[np.ndarray] = []
    random = np.random.default_rng(1)
    for _ in range(count):
        vector = random.standard_normal(size)
        for _ in range(2):
            for other in found:
                vector = vector - (vector @ other) * other
            b = np.array([int(v * 2.0 ** 60) << places for v in vector], object)[order]
            for k in range(size):
                b[k + 1:] -= factors[k + 1:, k] * b[k] >> places
            for k in range(size - 1, -1, -1):
                b[k] = (b[k] << places) // upper[k, k]
                b[:k] -= upper[:k, k] * b[k] >> places
            largest = max(map(abs, b))
            vector = np.array([v / largest for v in b])
            vector /= np.linalg.norm(vector)
        for other in found:
            vector = vector - (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    return found


def fit_whitening(vectors: DataFrame, vector: str = "embedding", scale: int = 64, components: int = 32) -> Whitening | None:
    """Fit the first `components` principal components on all usable vectors; None if there are none.

    Entries c count as floor(scale * c); adding a constant to all of them would
    change nothing. Vectors that are null or empty, or hold a null, infinite,
    missing or immense entry, take no part, nor do those of another length than
    most have. Directions in which the vectors do not vary are no components.
    """
    python_ready(vectors)
    matrix = exact_products(vectors, vector, scale)
    if matrix is None:
        return None
    spark, n, sums = vectors.sparkSession, matrix[0, 0], matrix[0, 1:]
    scatter = n * matrix[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, scale, sums, np.zeros((len(sums), 0)), np.zeros(0), [], 0.0)
    places = max(0, PLACES - trace.bit_length())
    polynomial = [c << places * i for i, c in enumerate(characteristic_polynomial(spark, scatter))]
    roots = largest_roots(polynomial, trace << places, components)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, root, count in batch.itertuples(index=False):
                shifted = np.array([[int(x) << places for x in row] for row in scatter], object)
                shifted[np.diag_indices(len(shifted))] -= int(root)
                out += [(i, int(root) / (1 << places), v.tolist()) for v in null_vectors(shifted << 64, count)]
            yield pd.DataFrame(out, columns=["place", "root", "vector"])

    table = spark.createDataFrame([(i, str(r), n) for i, (r, n) in enumerate(roots)], "place int, root string, count int").repartition(len(roots))
    solved = sorted(table.mapInPandas(solve, "place int, root double, vector array<double>").collect())[:components]
    basis, values = np.array([r["vector"] for r in solved]).T, np.array([r["root"] for r in solved])
    # the covariance that the projected rows have, from whole numbers as well
    whole = np.array([[int(v * 2.0 ** 80) for v in row] for row in basis], object)
    covariance = (whole.T @ scatter @ whole >> 100).astype(np.float64) / 2.0 ** 60 / np.sqrt(np.outer(values, values))
    return Whitening(n, scale, sums, basis, values, [float(v / trace) for v in values],
                     float(np.abs(covariance - np.eye(len(values))).max()))


def whitened(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector of the model's length that is usable, as described for `fit_whitening`.

    Columns: the key; deviation, the sum over dimensions of (n * x - sum)**2 with
    whole entries x, exact; whitened, one number per component, each with mean
    0 and variance 1 over the fitted rows. Repeated keys stay repeated.
    """
    weights = model.components / np.sqrt(model.roots)
    sums = model.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in whole_rows(batch.column(1), model.scale):
                if rows.shape[1] != len(sums):
                    continue
                largest = max(int(np.abs(rows).max()) * model.rows, *map(abs, sums)) * 2
                kind = np.int64 if largest ** 2 * len(sums) < 1 << 63 else object
                centred = rows.astype(kind) * model.rows - sums.astype(kind)
                values = centred.astype(np.float64) @ weights
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * weights.shape[1], values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array([str(d) for d in (centred * centred).sum(1)]), lists],
                                                 names=["key", "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.where(usable(vector)).select(F.col(key).alias("key"), vector)
    out = python_ready(rows).mapInArrow(project, f"key {kind}, deviation string, whitened array<double>")
    return out.select(F.col("key").alias(key), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened")
