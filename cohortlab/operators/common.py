"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null matches null; the key columns appear once.

    The right side's keys are renamed first, so the join also works when both
    sides derive from the same DataFrame.
    """
    renamed = {k: f"_rk_{i}" for i, k in enumerate(keys)}
    right_r = right
    for k, r in renamed.items():
        right_r = right_r.withColumnRenamed(k, r)
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
    joined = left.join(right_r, cond, how)
    if how in ("right", "full", "outer", "full_outer", "right_outer"):
        for k, r in renamed.items():
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(r)))
    return joined.drop(*renamed.values())


def crowded_keys(df: DataFrame, key: str, most: int = 100_000) -> DataFrame:
    """Keys that more than `most` rows share, with the number of `_parts` to deal these rows to."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    return sizes.select(key, F.ceil(F.col("_n") / most).cast("long").alias("_parts"))


def join_dealt(left: DataFrame, right: DataFrame, key: str, crowded: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join on one key where null matches null; rows of `crowded_keys` on the left are dealt to several tasks."""
    many = F.broadcast(crowded.select(F.col(key).alias("_crowded"), "_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    same = F.col(key).eqNullSafe(F.col("_crowded"))
    dealt = left.join(many, same, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts)).drop("_crowded", "_parts")
    copied = right.join(many, same, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_crowded", "_parts")
    return join_on_keys(dealt, copied, [key, "_part"], how).drop("_part")


def distinct_with_null(column: str):
    """Exact count of distinct values, a null counting as one more value when present; 0 without rows."""
    return (F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))).cast("long")
