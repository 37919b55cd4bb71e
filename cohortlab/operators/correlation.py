"""Spearman rank correlation as Spark aggregates.

rho is the Pearson correlation of average ranks over complete pairs.  Ranks
come from ``attach_midranks_many`` (no window over a whole column) and the
correlation from the ``covar_samp`` and ``stddev_samp`` aggregates, which are
partial aggregates and numerically stable.  A constant column gives a null
rho instead of a division error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.distributions import t_two_sided_p_col
from cohortlab.operators.ranks import attach_midranks_many


def _rho(cov: Column, sx: Column, sy: Column) -> Column:
    r = F.try_divide(cov, sx * sy)
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def spearman_test(df: DataFrame, x: str, y: str, by: Sequence[str] = (), min_pairs: int = 3) -> DataFrame:
    """Spearman test per `by`: (by..., n_pairs, rho, statistic_s, p_value).

    The p-value is two-sided from t = rho sqrt((m - 2)/(1 - rho^2)) on m - 2
    degrees of freedom; it is 0 when |rho| = 1.
    """
    by = list(by)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    ranked = attach_midranks_many(pairs, by, [x, y], ["_rx", "_ry"])
    agg = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n_pairs"),
        F.covar_samp("_rx", "_ry").alias("_cov"), F.stddev_samp("_rx").alias("_sx"),
        F.stddev_samp("_ry").alias("_sy"))
    m = F.col("n_pairs").cast("double")
    rho = F.when(F.col("n_pairs") >= min_pairs, _rho(F.col("_cov"), F.col("_sx"), F.col("_sy")))
    out = agg.withColumn("rho", rho)
    t = F.col("rho") * F.sqrt(F.try_divide(m - 2.0, F.lit(1.0) - F.col("rho") * F.col("rho")))
    return (out.withColumn("statistic_s", (m * m * m - m) * (F.lit(1.0) - F.col("rho")) / 6.0)
               .withColumn("p_value", F.when(F.abs("rho") == 1.0, F.lit(0.0))
                           .when(F.col("rho").isNotNull(), t_two_sided_p_col(t, m - 2.0)))
               .select(*by, "n_pairs", "rho", "statistic_s", "p_value"))


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs after listwise deletion: (var1, var2, rho, n_rows), diagonal included."""
    cols = list(columns)
    kept = df.select(*cols).dropna(subset=cols)
    ranked = attach_midranks_many(kept, [], cols, [f"_r{i}" for i in range(len(cols))])
    aggs = [F.count(F.lit(1)).cast("long").alias("n_rows")]
    for i in range(len(cols)):
        aggs.append(F.stddev_samp(f"_r{i}").alias(f"_s{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(f"_r{i}", f"_r{j}").alias(f"_c{i}_{j}"))
    moments = ranked.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                rho = F.when(F.col(f"_s{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                rho = _rho(F.col(f"_c{lo}_{hi}"), F.col(f"_s{lo}"), F.col(f"_s{hi}"))
            cells.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                  F.when(F.col("n_rows") >= 2, rho).cast("double").alias("rho")))
    return moments.select(F.inline(F.array(*cells)), "n_rows").select("var1", "var2", "rho", "n_rows")
