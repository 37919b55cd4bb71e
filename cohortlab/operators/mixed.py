"""Random-intercept linear mixed models fitted by REML from aggregated moments.

Model: y_ij = x_ij b + u_i + e_ij with u_i ~ N(0, tau2) and e_ij ~ N(0, sigma2).
With lambda = tau2 / sigma2 and z = [x, y], the generalised cross-product
matrix is

    Z' V^-1 Z = (W + sum_k k / (1 + k lambda) B_k) / sigma2,

where W is the pooled within-subject scatter and B_k sums the outer products
of the subject means over subjects with k rows.

All models on one frame share one scan of it, however many there are. Each row
gives every model for which it is complete a few sparse cells: the intercept, its
numbers, the level it has of each text covariate, and the outcome. Tasks sum the
products of cells per model, and the cells per model and subject, before anything
is shuffled, so a very large subject does not concentrate in a task. Subjects are
then rolled up by size; there are at most sqrt(2N) distinct sizes. Only those
sums reach the solve, which runs per model in ``applyInPandas``:

* the profiled REML criterion (N - p) log RSS + sum m_k log(1 + k lambda) +
  log det X'V^-1X is minimised over lambda >= 0 (lambda = 0 is tried
  explicitly and reported as a singular fit);
* coefficients, their covariance sigma2 (X'V^-1X)^-1, and Satterthwaite
  degrees of freedom 2 v^2 / (g' A g) for each contrast, where g is the
  gradient of the contrast variance in (sigma2, tau2) and A is twice the
  inverse Hessian of the REML deviance (Kuznetsova et al., 2017);
* aliased (collinear) terms are reported with null numbers.

Numbers are centred and scaled before the moments are formed and the results
are transformed back.  Text covariates become indicators of every level but
the baseline, in binary string order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cohortlab.functions.distributions import t_quantile, t_two_sided_p
from cohortlab.session import ship_package
from cohortlab.sources.workspace import cut_lineage

# The solve holds dense matrices with one row per number and level.
MAX_COLUMNS = 2500
INTERCEPT = "(Intercept)"

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("term_index", T.LongType()),
    T.StructField("term", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("df", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType()),
    T.StructField("n", T.LongType()), T.StructField("n_level", T.LongType()),
    T.StructField("emmean", T.DoubleType()), T.StructField("emmean_std_error", T.DoubleType()),
    T.StructField("emmean_df", T.DoubleType()), T.StructField("singular", T.BooleanType()),
    T.StructField("subject_variance", T.DoubleType()), T.StructField("residual_variance", T.DoubleType()),
])


@dataclass
class ModelSpec:
    """One random-intercept model: outcome, subject, numeric and text covariates."""

    name: str
    frame: DataFrame
    y: str
    subject: str
    numeric: list[str] = field(default_factory=list)
    categorical: dict[str, str | None] = field(default_factory=dict)
    order: list[str] | None = None
    # whether the frame is stored with the rows of a subject together, so that they need no shuffle
    together: bool = False

    @property
    def terms(self) -> list[str]:
        """Covariates in formula order (numeric and text covariates interleaved as given)."""
        return list(self.order) if self.order else [*self.numeric, *self.categorical]

    @property
    def columns(self) -> list[str]:
        return [self.y, self.subject, *self.terms]

    def complete(self) -> DataFrame:
        return self.frame.select(*self.columns).dropna(subset=self.columns)


def discover_levels(spec: ModelSpec) -> dict[str, list[tuple[str, int]]]:
    """Levels (with row counts) of every text covariate after dropping the model's incomplete rows."""
    cells = F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("string").alias("level")) for c in spec.categorical])
    found: dict[str, list[tuple[str, int]]] = {}
    for r in spec.complete().select(F.inline(cells)).groupBy("covariate", "level").count().collect():
        found.setdefault(r["covariate"], []).append((r["level"], r["count"]))
    return found


def _ordered_levels(levels: list[tuple[str, int]], baseline: str | None, covariate: str):
    names = sorted(lv for lv, _ in levels)
    if baseline is None:
        baseline = names[0]
    if baseline not in names:
        raise ValueError(f"baseline {baseline!r} of {covariate} is absent after dropping incomplete rows")
    return [baseline, *[lv for lv in names if lv != baseline]]


def number_scales(frame: DataFrame, columns: set[str]) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation of numbers over their non-null rows (0 and 1 where there is none or no spread)."""
    names = sorted(columns)
    row = frame.agg(*[F.array(F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))) for c in names]).first()
    return {c: (mean or 0.0, spread or 1.0) for c, (mean, spread) in zip(names, row)}


def _row_cells(batch: pa.RecordBatch, subject: str, terms: list[tuple[str, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Complete rows of a model as cells: subjects, cell numbers and values (both rows x places), and what each number stands for.

    Place 0 is the intercept; the terms follow in formula order, then the outcome.
    """
    columns = {name: batch.column(batch.schema.get_field_index(name)) for name in (subject, *(t for t, _ in terms))}
    complete = np.logical_and.reduce([c.is_valid().to_numpy(zero_copy_only=False) for c in columns.values()])
    rows = np.flatnonzero(complete)
    numbers, values, meaning = np.zeros((len(rows), len(terms) + 1), np.int64), np.ones((len(rows), len(terms) + 1)), [(0, None)]
    for place, (name, categorical) in enumerate(terms, 1):
        column = columns[name].take(pa.array(rows))
        if categorical:
            levels = column.dictionary_encode()
            numbers[:, place] = len(meaning) + levels.indices.to_numpy()
            meaning += [(place, level) for level in levels.dictionary.to_pylist()]
        else:
            numbers[:, place], values[:, place] = len(meaning), column.to_numpy()
            meaning.append((place, None))
    return columns[subject].take(pa.array(rows)), numbers, values, meaning


def together_by_subject(rows: DataFrame, subject: str) -> DataFrame:
    """Rows sorted so that a subject's rows follow each other in one task; only very large subjects, and those at a cut, have several."""
    others = [c for c in rows.columns if c != subject]
    return rows.repartitionByRange(subject, *others).sortWithinPartitions(subject)


def stacked_moments(specs: list[ModelSpec], scales: dict[str, tuple[float, float]]) -> DataFrame:
    """Sums of products of two cells for all models on one frame, in a single scan of it.

    Columns: model, k, a, a_level, b, b_level and total. Without k, a total is
    over all rows of the model; with k, it sums the products of two cells' totals
    in each subject over the subjects with k rows.
    """
    frame, subject = specs[0].frame, specs[0].subject
    # an outcome may be a covariate of another model; text covariates keep a column of their own
    models = {s.name: [*((f"text {t}" if t in s.categorical else t, t in s.categorical) for t in s.terms), (s.y, False)] for s in specs}
    wanted = {name: categorical for terms in models.values() for name, categorical in terms}
    rows = frame.select(F.col(subject).alias("subject key"), *[
        F.col(c.removeprefix("text ")).cast("string").alias(c) if text else ((F.col(c).cast("double") - scales[c][0]) / scales[c][1]).alias(c)
        for c, text in wanted.items()])
    kind = rows.schema["subject key"].dataType
    subject_type = to_arrow_type(kind)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(model: str, subjects: pa.Array, a: list, b: list, totals: np.ndarray) -> pa.RecordBatch:
            places = [pa.array([x[i] for x in side], kind) for side in (a, b) for i, kind in ((0, pa.int32()), (1, pa.string()))]
            return pa.RecordBatch.from_arrays([pa.array([model] * len(totals), pa.string()), subjects, *places, pa.array(totals, pa.float64())],
                                              names=["model", "subject", "a", "a_level", "b", "b_level", "total"])

        products: dict[str, dict[tuple, float]] = {model: defaultdict(float) for model in models}
        for batch in batches:
            for model, terms in models.items():
                subjects, numbers, values, meaning = _row_cells(batch, "subject key", terms)
                for i in range(numbers.shape[1]):
                    for j in range(i, numbers.shape[1]):
                        pairs, at = np.unique(numbers[:, i] * len(meaning) + numbers[:, j], return_inverse=True)
                        for pair, total in zip(pairs.tolist(), np.bincount(at, values[:, i] * values[:, j]).tolist()):
                            products[model][meaning[pair // len(meaning)], meaning[pair % len(meaning)]] += total
                who = subjects.dictionary_encode()
                keys, at = np.unique(who.indices.to_numpy()[:, None] * len(meaning) + numbers, return_inverse=True)
                cells = [meaning[i] for i in (keys % len(meaning)).tolist()]
                yield table(model, who.dictionary.take(pa.array(keys // len(meaning))), cells, [(None, None)] * len(keys),
                            np.bincount(at.ravel(), values.ravel()))
        for model, found in products.items():
            pairs = list(found)
            yield table(model, pa.nulls(len(pairs), subject_type), [a for a, _ in pairs], [b for _, b in pairs], np.array(list(found.values()), float))

    schema = f"model string, subject {kind.simpleString()}, a int, a_level string, b int, b_level string, total double"
    # a task adds up most subjects as a whole, and has few cells to hold and to pass on
    placed = rows if specs[0].together else together_by_subject(rows, "subject key")
    cells = cut_lineage(placed.mapInArrow(add_up, schema))
    # a subject has one cell per number and level that it shows; one shuffle serves both sums
    whole = (cells.where(F.col("b").isNull()).repartition("model", "subject")
             .groupBy("model", "subject", "a", "a_level").agg(F.sum("total").alias("total")))
    per_subject = whole.groupBy("model", "subject").agg(
        F.collect_list(F.struct("a", "a_level", "total")).alias("cells"), F.max(F.when(F.col("a") == 0, F.col("total"))).cast("long").alias("k"))
    crossed = (per_subject.select("model", "k", "cells", F.explode("cells").alias("x")).select("model", "k", "x", F.explode("cells").alias("y"))
               .where(F.struct("x.a", "x.a_level") <= F.struct("y.a", "y.a_level")))
    subjects = (crossed.groupBy("model", "k", "x.a", "x.a_level", F.col("y.a").alias("b"), F.col("y.a_level").alias("b_level"))
                .agg(F.sum(F.col("x.total") * F.col("y.total")).alias("total")))
    overall = cells.where(F.col("b").isNotNull()).groupBy("model", "a", "a_level", "b", "b_level").agg(F.sum("total").alias("total"))
    return overall.withColumn("k", F.lit(None).cast("long")).unionByName(subjects)


class _Reml:
    """REML criterion and inference from moments on the standardised scale.

    The matrix for a variance ratio is put together from its cells each time, so
    memory does not grow with the number of subject sizes times its square.
    """

    def __init__(self, place: np.ndarray, k: np.ndarray, total: np.ndarray, d: int):
        """`place` numbers the matrix cell of each total; k is 0 for totals over all rows."""
        self.d, self.place, self.k, self.total = d, place, k, total
        first = (place == 0) & (k > 0)
        self.ks, self.ms = k[first], total[first] / k[first] ** 2
        self.N = float((self.ks * self.ms).sum())

    def matrix(self, lam: float, keep: np.ndarray) -> np.ndarray:
        # a subject's mean counts k / (1 + k lambda) instead of k
        weight = np.where(self.k > 0, -lam / (1.0 + self.k * lam), 1.0)
        upper = np.bincount(self.place, self.total * weight, self.d ** 2).reshape(self.d, self.d)
        M = upper + upper.T - np.diag(np.diag(upper))
        idx = np.append(keep, self.d - 1)
        return M[np.ix_(idx, idx)]

    def pieces(self, lam: float, keep: np.ndarray):
        M = self.matrix(lam, keep)
        p = len(keep)
        Mxx, Mxy, Myy = M[:p, :p], M[:p, p], M[p, p]
        beta = np.linalg.solve(Mxx, Mxy)
        rss = max(Myy - Mxy @ beta, 1e-300)
        return Mxx, beta, rss

    def profiled(self, lam: float, keep: np.ndarray) -> float:
        Mxx, _, rss = self.pieces(lam, keep)
        p = len(keep)
        sign, logdet = np.linalg.slogdet(Mxx)
        return (self.N - p) * math.log(rss) + float((self.ms * np.log1p(self.ks * lam)).sum()) + logdet

    def deviance(self, s2: float, t2: float, keep: np.ndarray) -> float:
        lam = t2 / s2
        Mxx, _, rss = self.pieces(lam, keep)
        p = len(keep)
        _, logdet = np.linalg.slogdet(Mxx)
        return ((self.N - p) * math.log(s2) + float((self.ms * np.log1p(self.ks * lam)).sum())
                + logdet + rss / s2)


def _estimable(W0: np.ndarray, p: int, tol: float = 1e-9) -> np.ndarray:
    """Columns of X'X kept in order; a column within the span of earlier ones is aliased."""
    keep = []
    for j in range(p):
        trial = keep + [j]
        sub = W0[np.ix_(trial, trial)]
        if keep:
            a = W0[np.ix_(keep, keep)]
            b = W0[np.ix_(keep, [j])]
            resid = W0[j, j] - float(b.T @ np.linalg.solve(a, b))
        else:
            resid = sub[0, 0]
        if resid > tol * max(W0[j, j], 1e-300):
            keep.append(j)
    return np.array(keep, dtype=int)


def _minimise_lambda(reml: _Reml, keep: np.ndarray) -> float:
    grid = [0.0] + [10.0 ** e for e in np.arange(-8.0, 6.01, 0.25)]
    values = [reml.profiled(lam, keep) for lam in grid]
    best = int(np.argmin(values))
    if best == 0:
        lo, hi = 0.0, grid[1]
    else:
        lo, hi = grid[best - 1], grid[min(best + 1, len(grid) - 1)]
    # Golden-section search on log(1 + lambda) inside the bracket.
    def f(u: float) -> float:
        return reml.profiled(math.expm1(u), keep)

    a, b = math.log1p(lo), math.log1p(hi)
    g = (math.sqrt(5.0) - 1.0) / 2.0
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(200):
        if abs(b - a) < 1e-13 * max(1.0, abs(a)):
            break
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    lam = math.expm1((a + b) / 2.0)
    if reml.profiled(0.0, keep) <= reml.profiled(lam, keep):
        return 0.0
    return max(lam, 0.0)


def _hessian(fn, x: np.ndarray) -> np.ndarray:
    n = len(x)
    h = np.maximum(np.abs(x) * 1e-4, 1e-10)
    H = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            ei, ej = np.eye(n)[i] * h[i], np.eye(n)[j] * h[j]
            val = (fn(x + ei + ej) - fn(x + ei - ej) - fn(x - ei + ej) + fn(x - ei - ej)) / (4 * h[i] * h[j])
            H[i, j] = H[j, i] = val
    return H


def _model_columns(pdf: pd.DataFrame, spec_terms: list[tuple[str, bool, str | None]]):
    """Design columns of a model from its moment rows: (term, level) in order, level counts, and the column of each cell."""
    counts = {(r.a, r.a_level): int(round(r.total)) for r in pdf[pdf["k"].isna()].itertuples()
              if r.a == r.b and r.a_level == r.b_level and r.a_level is not None}
    columns, info, position = [(INTERCEPT, None)], {}, {(0, None): 0}
    for place, (name, categorical, baseline) in enumerate(spec_terms, 1):
        if categorical:
            levels = [(level, n) for (at, level), n in counts.items() if at == place]
            ordered = _ordered_levels(levels, baseline, name)
            info[name] = ordered, dict(levels)
            position[place, ordered[0]] = -1
        for level in ordered[1:] if categorical else [None]:
            position[place, level] = len(columns)
            columns.append((name, level))
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"{len(columns)} numbers and levels are more than {MAX_COLUMNS}")
    position[len(spec_terms) + 1, None] = len(columns)
    return columns, info, position


def solve_model(pdf: pd.DataFrame, spec_terms: list[tuple[str, bool, str | None]], scales: list[tuple[float, float]]) -> pd.DataFrame:
    """Fit one model from its moment rows; one output row per term, baselines included.

    `spec_terms` holds name, whether it is text, and baseline of each term;
    `scales` the mean and spread of each term and of the outcome.
    """
    model = pdf["model"].iloc[0]
    pdf = pdf.astype({"a_level": object, "b_level": object}).replace({"a_level": {np.nan: None}, "b_level": {np.nan: None}})
    columns, level_info, position = _model_columns(pdf, spec_terms)
    p_all, d = len(columns), len(columns) + 1
    at = np.array([[position[r.a, r.a_level], position[r.b, r.b_level]] for r in pdf.itertuples()])
    used = at.min(1) >= 0
    at = np.sort(at[used], axis=1)
    reml = _Reml(at[:, 0] * d + at[:, 1], pdf["k"].fillna(0).to_numpy(float)[used], pdf["total"].to_numpy(float)[used], d)
    W0 = reml.matrix(0.0, np.arange(p_all))[:p_all, :p_all]
    keep = _estimable(W0, p_all)
    lam = _minimise_lambda(reml, keep)
    Mxx, beta_s, rss = reml.pieces(lam, keep)
    s2 = rss / (reml.N - len(keep))
    t2 = lam * s2
    # Map standardised coefficients back: beta = a + T beta_s.
    my, sy = scales[-1]
    Tm = np.zeros((p_all, p_all))
    Tm[0, 0] = sy
    of_term = {name: scale for (name, *_), scale in zip(spec_terms, scales)}
    for j in range(1, p_all):
        mean, spread = of_term[columns[j][0]]
        Tm[0, j] = -sy * mean / spread
        Tm[j, j] = sy / spread
    Tk = Tm[:, keep]
    beta = Tk @ beta_s
    beta[0] += my

    def covariance(v: np.ndarray) -> np.ndarray:
        return Tk @ (v[0] * np.linalg.inv(reml.pieces(v[1] / v[0], keep)[0])) @ Tk.T

    x0 = np.array([s2, t2])
    cov, singular, A = covariance(x0), lam <= 0.0, None
    if not singular:
        def dev(v: np.ndarray) -> float:
            return reml.deviance(v[0], v[1], keep) if v[0] > 0 and v[1] >= 0 else np.inf

        try:
            A = 2.0 * np.linalg.inv(_hessian(dev, x0))
        except np.linalg.LinAlgError:
            pass
    if A is not None:
        # how the covariance of the coefficients moves with either variance, once for all contrasts
        steps = np.diag(np.maximum(np.abs(x0) * 1e-4, 1e-10))
        slopes = [(covariance(x0 + h) - covariance(x0 - h)) / (2 * h.sum()) for h in steps]

    def contrast(cvec: np.ndarray):
        on = np.flatnonzero(cvec)
        block, c = np.ix_(on, on), cvec[on]
        var = float(c @ cov[block] @ c)
        if var <= 0:
            return math.nan, math.nan
        if A is None:
            return var, reml.N - len(keep)
        g = np.array([c @ slope[block] @ c for slope in slopes])
        denom = float(g @ A @ g)
        return var, 2.0 * var * var / denom if denom > 0 else math.nan

    kept = set(int(k) for k in keep)
    rows = []
    intercept_c = np.zeros(p_all)
    intercept_c[0] = 1.0
    order = [(term, level, i) for i, (term, level) in enumerate(columns)]
    emitted_baseline = set()
    for idx, (term, level, col) in enumerate(order):
        if term in level_info and term not in emitted_baseline:
            emitted_baseline.add(term)
            ordered, counts = level_info[term]
            var0, dof0 = contrast(intercept_c) if 0 in kept else (math.nan, math.nan)
            rows.append({"term": term, "level": ordered[0], "n_level": counts.get(ordered[0]),
                         "emmean": beta[0] if 0 in kept else None,
                         "emmean_std_error": math.sqrt(var0) if var0 == var0 else None,
                         "emmean_df": dof0 if dof0 == dof0 else None})
        row = {"term": term, "level": level}
        if term in level_info:
            row["n_level"] = level_info[term][1].get(level)
        if col in kept:
            c = np.zeros(p_all)
            c[col] = 1.0
            est = float(beta[col])
            var, dof = contrast(c)
            se = math.sqrt(var) if var == var else math.nan
            tq = t_quantile(0.975, dof) if dof == dof else math.nan
            row.update({"estimate": est, "std_error": se, "df": dof,
                        "p_value": t_two_sided_p(est / se, dof) if se == se and se > 0 else math.nan,
                        "ci_low": est - tq * se, "ci_high": est + tq * se})
            if term in level_info:
                cm = c + intercept_c
                vm, dm = contrast(cm)
                row.update({"emmean": float(beta[0] + beta[col]),
                            "emmean_std_error": math.sqrt(vm) if vm == vm else None, "emmean_df": dm})
        rows.append(row)
    out = pd.DataFrame(rows)
    for col_name in RESULT_SCHEMA.names:
        if col_name not in out.columns:
            out[col_name] = None
    out["model"] = model
    out["term_index"] = np.arange(len(out), dtype=np.int64)
    out["n"] = int(round(reml.N))
    out["singular"] = singular
    out["subject_variance"] = t2 * sy * sy
    out["residual_variance"] = s2 * sy * sy
    float_cols = ["estimate", "std_error", "df", "p_value", "ci_low", "ci_high", "emmean",
                  "emmean_std_error", "emmean_df", "subject_variance", "residual_variance"]
    for c in float_cols:
        out[c] = pd.to_numeric(out[c], errors="coerce").astype("float64")
    out["n_level"] = pd.to_numeric(out["n_level"], errors="coerce").astype("Int64")
    return out[RESULT_SCHEMA.names]


def fit_random_intercept(spark: SparkSession, specs: list[ModelSpec]) -> DataFrame:
    """Fit every model of `specs` in one job; returns one row per term and model.

    Models on the same frame share two scans of it: one for the scale of the
    numbers, one for all moments. A model without a complete
    row has no rows here.

    Columns: model, term_index, term, level, estimate, std_error, df, p_value,
    ci_low, ci_high, n (rows used), n_level (rows at a level), emmean,
    emmean_std_error, emmean_df (intercept plus a level's coefficient), singular
    (zero subject variance), subject_variance, residual_variance.
    """
    ship_package(spark)
    frames: dict[tuple, list[ModelSpec]] = {}
    for spec in specs:
        frames.setdefault((id(spec.frame), spec.subject, spec.together), []).append(spec)
    plans, moments = {}, None
    for shared in frames.values():
        numbers = {c for spec in shared for c in (*spec.terms, spec.y) if c not in spec.categorical}
        scales = number_scales(shared[0].frame, numbers)
        for spec in shared:
            plans[spec.name] = ([(t, t in spec.categorical, spec.categorical.get(t)) for t in spec.terms],
                                [(0.0, 1.0) if c in spec.categorical else scales[c] for c in spec.terms] + [scales[spec.y]])
        stacked = stacked_moments(shared, scales)
        moments = stacked if moments is None else moments.unionByName(stacked)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return solve_model(pdf, *plans[pdf["model"].iloc[0]])

    return moments.groupBy("model").applyInPandas(solve, RESULT_SCHEMA)
