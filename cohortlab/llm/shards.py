"""Shards that all hold the mixture of sources of the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import power_of_two

# Rows that one window of the ranking holds on average.
ROWS_PER_BUCKET = 20_000


def _ranked(df: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    `bucket` cuts a group into runs that follow that order, so each window
    holds one run and a group of any size spreads over many tasks.
    """
    df = df.withColumn("bucket", bucket)
    counts = df.groupBy(*group, "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(c).alias(f"of_{c}") for c in group], F.col("bucket").alias("of_bucket"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    own = Window.partitionBy(*group, "bucket").orderBy(*order)
    numbered = df.withColumn("number", F.row_number().over(own) - 1)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*group, "bucket"]]
    return (numbered.join(counts, same)
            .withColumn(name, F.col("rows_before") + F.col("number"))
            .drop("bucket", "number", "rows_before", *[f"of_{c}" for c in [*group, "bucket"]]))


def mixed_shards(df: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
                 keep: tuple[str, ...] = (), seed: int = 17) -> DataFrame:
    """Deal all rows into `shards` shards that each hold every source in its overall share.

    Rows of one source are shuffled by a seeded hash and get the fractional
    rank (number + 1/2) / rows of the source. Sorting all rows by it interleaves
    the sources in proportion, and `shards` equal cuts of that order differ by
    at most one row in total and in each source by about one.

    Returns the columns `keep`, then `shard` (int) and `slot` (long, gapless
    from 0 in each shard). A null source is a source of its own, null keys are
    ordinary values, repeated rows are dealt one by one, and an empty table
    gives no rows. Rows that agree in source, key and all of `keep` may swap
    places, which changes nothing in the result.
    """
    rows = df.select(F.struct(*[F.col(c) for c in keep]).alias("kept"), F.col(source).alias("source"),
                     F.col(key).alias("key"))
    rows = rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "key", F.xxhash64("kept")))
    sizes = rows.groupBy("source").agg(F.count("*").alias("source_rows"))
    total = sizes.agg(F.sum("source_rows")).first()[0] or 0
    buckets = power_of_two(total / ROWS_PER_BUCKET)
    shift = 64 - (buckets.bit_length() - 1)
    high = F.shiftright("shuffled", shift) if shift < 64 else F.lit(0).cast("long")
    rows = _ranked(rows, ["source"], high, ["shuffled", "key", "kept"], "place")
    sizes = sizes.withColumnRenamed("source", "sized")
    rows = (rows.join(sizes, F.col("source").eqNullSafe(F.col("sized")))
            .withColumn("share", (F.col("place") + 0.5) / F.col("source_rows")))
    rows = _ranked(rows, [], F.floor(F.col("share") * buckets), ["share", "source", "shuffled", "key", "kept"], "place")
    # in whole numbers: shard k starts at the first place p with p * shards >= k * total
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (rows.withColumn("shard", shard).withColumn("slot", F.col("place") - start)
            .select("kept.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))
