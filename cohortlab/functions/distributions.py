"""Tail probabilities and quantiles of the normal, t and chi-square laws.

These run on aggregated rows only (one row per test or per coefficient). The
chi-square tail of whole degrees of freedom is a finite sum; the t tail is an
integral over the angle whose tangent is t / sqrt(df), where the density is a
power of the cosine. ``*_col`` wrappers expose them to DataFrames as vectorised
pandas UDFs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Nodes and weights of a 40-point Gauss-Legendre rule on [0, 1].
_NODES, _WEIGHTS = (x / 2 for x in np.polynomial.legendre.leggauss(40))
_NODES = _NODES + 0.5
_PANELS = 8
# Tails stop where the density has fallen by this factor in logarithms.
_NEGLIGIBLE = 45.0


def norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _log_gamma_half_step(a: float) -> float:
    """log(Gamma(a + 1/2) / Gamma(a)), by its asymptotic series where the two logarithms would cancel."""
    if a < 1000:
        return math.lgamma(a + 0.5) - math.lgamma(a)
    return 0.5 * math.log(a) + math.log1p(-1 / (8 * a) + 1 / (128 * a * a))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with `df` degrees of freedom, at least one."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0
    if math.isinf(df):
        return 2.0 * norm_sf(abs(t))
    start, power = math.atan(abs(t) / math.sqrt(df)), df - 1.0
    if start == 0.0:
        return 1.0
    least = math.cos(start) * math.exp(-_NEGLIGIBLE / power) if power > 0 else 0.0
    width = math.acos(least) - start
    angle = start + width * (np.arange(_PANELS)[:, None] + _NODES) / _PANELS
    area = float((np.exp(power * np.log(np.cos(angle))) * _WEIGHTS).sum()) * width / _PANELS
    return min(1.0, 2.0 / math.sqrt(math.pi) * math.exp(_log_gamma_half_step(df / 2.0)) * area)


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Inverse of the t distribution function, by bisection on the CDF."""
    if df is None or math.isnan(df) or df <= 0 or not 0.0 < p < 1.0:
        return math.nan
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square law for a whole number of degrees of freedom."""
    if x is None or df is None or math.isnan(x) or math.isnan(df) or df <= 0:
        return math.nan
    if x <= 0:
        return 1.0
    y, terms = x / 2.0, int(df) // 2
    # even: exp(-y) sum y^k / k!; odd: erfc(sqrt y) and the same sum over half-integers
    first = 0.5 * (int(df) % 2)
    k = first + np.arange(terms)
    logs = -y + k * math.log(y) - math.lgamma(first + 1.0) - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])[:terms]
    return min(1.0, float(np.exp(logs).sum()) + (math.erfc(math.sqrt(y)) if first else 0.0))


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    rows = zip(*[s.astype("float64") for s in series])
    out = [fn(*vals) if not any(v is None or math.isnan(v) for v in vals) else math.nan for vals in rows]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_two_sided_p, t, df)


@F.pandas_udf(T.DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_quantile, p, df)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(chi2_sf, x, df)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def t_two_sided_p_col(t: Column, df: Column) -> Column:
    return _nan_to_null(_t_two_sided_udf(t.cast("double"), df.cast("double")))


def t_quantile_col(p: Column, df: Column) -> Column:
    return _nan_to_null(_t_quantile_udf(p.cast("double"), df.cast("double")))


def chi2_sf_col(x: Column, df: Column) -> Column:
    return _nan_to_null(_chi2_sf_udf(x.cast("double"), df.cast("double")))
