"""Exact ranks and quantiles within groups, without a window over a whole group.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a rank window puts a whole group into one task; both break when
one group (a subject, a product code, or the whole table) holds a large
share of the rows.  Here a group's values are first counted by value (a
partial aggregate), so a frequent value is a single row. Spark then sorts the
values into ranges, with splitters from a sample and as many ranges as the
session has shuffle partitions. Prefix counts are summed within each range, and
the totals of earlier ranges are added, so every window holds one range's
distinct values or one row per range.

Quantile types follow Hyndman and Fan (1996): type 7 interpolates linearly
between order statistics; type 2 averages the two order statistics around a
whole-number position and takes the next one otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.common import join_on_keys
from cohortlab.sources.workspace import cut_lineage


def _with_group(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group:
        return df, list(group)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def value_positions(df: DataFrame, group: Sequence[str], value: str, buckets: int | None = None) -> DataFrame:
    """One row per (group, distinct non-null value): `_v`, `_cnt`, `_before` (rows below it) and `_n`.

    `buckets` sets the number of ranges that values are sorted into.
    """
    src, keys = _with_group(df, group)
    counts = src.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    # splitters are sampled anew in every run, so the ranges are stored once and read from there
    ranges = counts.repartitionByRange(*[n for n in [buckets] if n], *keys, "_v")
    stored = cut_lineage(ranges.withColumn("_part", F.spark_partition_id()))
    totals = stored.groupBy(*keys, "_part").agg(F.sum("_cnt").alias("_total"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({"_offset": F.coalesce(F.sum("_total").over(earlier), F.lit(0)), "_n": F.sum("_total").over(whole)})
    within = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    positioned = stored.withColumn("_within", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
    out = join_on_keys(positioned, totals, [*keys, "_part"])
    return out.select(*keys, "_v", "_cnt", (F.col("_offset") + F.col("_within")).alias("_before"), "_n")


def midranks(df: DataFrame, group: Sequence[str], value: str, buckets: int | None = None) -> DataFrame:
    """Average ranks of the distinct values: (group, `_v`, `_cnt`, `_n`, `_rank`)."""
    pos = value_positions(df, group, value, buckets)
    return pos.withColumn("_rank", F.col("_before") + (F.col("_cnt") + F.lit(1)) / F.lit(2.0))


def attach_midranks(df: DataFrame, group: Sequence[str], value: str, out: str,
                    buckets: int | None = None) -> DataFrame:
    """Add the average rank of `value` within `group` to every row (null for a null value)."""
    ranks = midranks(df, group, value, buckets).select(*group, "_v", F.col("_rank").alias(out))
    keyed = df.withColumn("_v", F.col(value))
    return join_on_keys(keyed, ranks, [*group, "_v"], how="left").drop("_v")


def attach_midranks_many(df: DataFrame, group: Sequence[str], columns: Sequence[str], outs: Sequence[str],
                         buckets: int | None = None) -> DataFrame:
    """Average ranks of each of `columns` within `group`, one row per row of `df`: group, `columns` as doubles, and `outs`.

    The columns are stacked to (row, group, column, value), so one ranking and
    one join serve all of them; ranks then come back together by row. The plan
    has the same size however many columns there are. Values are ranked as
    doubles; the rank of a null is null.
    """
    group = list(group)
    rows = cut_lineage(df.select(*group, *columns).withColumn("_row", F.monotonically_increasing_id()))
    stacked = rows.select("_row", *group, F.inline(F.array(*[
        F.struct(F.lit(o).alias("_var"), F.col(c).cast("double").alias("_v")) for c, o in zip(columns, outs)])))
    ranks = midranks(stacked, [*group, "_var"], "_v", buckets).select(*group, "_var", "_v", "_rank")
    ranked = join_on_keys(stacked, ranks, [*group, "_var", "_v"], how="left")
    back = [F.max(F.when(F.col("_var") == o, F.col(source))).alias(name)
            for source, names in (("_v", columns), ("_rank", outs)) for o, name in zip(outs, names)]
    return ranked.groupBy("_row", *group).agg(*back).drop("_row")


def tie_term(df: DataFrame, group: Sequence[str], value: str, buckets: int | None = None) -> DataFrame:
    """Per group: n and T = sum of (t^3 - t) over groups of tied values."""
    src, keys = _with_group(df, group)
    counts = (src.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_t")))
    agg = counts.groupBy(*keys).agg(
        F.sum("_t").alias("_n"),
        F.sum(F.col("_t").cast("double") ** 3 - F.col("_t")).alias("_ties"),
        F.count(F.lit(1)).alias("_distinct"))
    return agg if group else agg.drop("_all")


def _order_stat_plan(n: Column, p: float, qtype: int) -> tuple[Column, Column, Column]:
    """Ranks r1, r2 and weight w with quantile = x(r1) + w (x(r2) - x(r1))."""
    nd = n.cast("double")
    if qtype == 7:
        h = (nd - 1.0) * F.lit(p)
        lo = F.floor(h)
        r1 = lo.cast("long") + 1
        r2 = F.least(F.ceil(h).cast("long") + 1, n)
        return r1, r2, h - lo
    if qtype == 2:
        j = nd * F.lit(p)
        whole = j == F.floor(j)
        r_lo = F.greatest(F.least(F.floor(j).cast("long"), n), F.lit(1).cast("long"))
        r_hi = F.greatest(F.least(F.floor(j).cast("long") + 1, n), F.lit(1).cast("long"))
        r_up = F.greatest(F.least(F.ceil(j).cast("long"), n), F.lit(1).cast("long"))
        r1 = F.when(whole, r_lo).otherwise(r_up)
        r2 = F.when(whole, r_hi).otherwise(r_up)
        return r1, r2, F.when(whole, F.lit(0.5)).otherwise(F.lit(0.0))
    raise ValueError(f"unsupported quantile type {qtype}")


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: dict[str, float], qtype: int = 7,
                    buckets: int | None = None) -> DataFrame:
    """Exact sample quantiles per group: (group..., n, one column per entry of `probs`).

    Groups without a non-null value are absent.
    """
    pos = value_positions(df, group, value, buckets)
    keys = list(group) or ["_all"]
    plans = {name: _order_stat_plan(F.col("_n"), p, qtype) for name, p in probs.items()}
    wanted = []
    for k, (name, (r1, r2, _)) in enumerate(plans.items()):
        wanted.append(F.struct(F.lit(2 * k).alias("slot"), r1.alias("r")))
        wanted.append(F.struct(F.lit(2 * k + 1).alias("slot"), r2.alias("r")))
    lo, hi = F.col("_before"), F.col("_before") + F.col("_cnt")
    hits = (pos.withColumn("_hit", F.explode(F.filter(F.array(*wanted), lambda s: (s["r"] > lo) & (s["r"] <= hi))))
               .select(*keys, "_n", F.col("_hit.slot").alias("_slot"), "_v"))
    aggs = [F.first("_n").alias("n")]
    for k, name in enumerate(plans):
        aggs.append(F.max(F.when(F.col("_slot") == 2 * k, F.col("_v"))).alias(f"_a{k}"))
        aggs.append(F.max(F.when(F.col("_slot") == 2 * k + 1, F.col("_v"))).alias(f"_b{k}"))
    picked = hits.groupBy(*keys).agg(*aggs)
    outs = []
    for k, (name, (_, _, w)) in enumerate(plans.items()):
        a, b = F.col(f"_a{k}"), F.col(f"_b{k}")
        outs.append(F.when(a == b, a).otherwise(a + w * (b - a)).alias(name))
    result = picked.withColumn("_n", F.col("n")).select(*keys, F.col("n").cast("long").alias("n"), *outs)
    return result if group else result.drop("_all")
