"""Ordered operators over per-subject series that stay balanced under skew.

A window partitioned by subject puts all of one subject's rows into one
task.  When one subject holds a large share of all rows that task becomes
the whole job, so the operators here never window over a raw subject group:

* ``number_within`` numbers rows within a group by nested prefix counts.
  Level one counts rows per (group, day); a window over that table has at
  most one row per calendar day per group.  Level two counts rows per
  (group, day, tie key, block of the row number); a window over it is bounded
  by the tie keys and blocks of one group-day.  The raw rows are then numbered
  only within a (group, day, tie key, block) cell of at most ``block`` rows.
* ``attach_neighbours`` fetches the previous and the next row of a numbered
  series by equi-joins on (group, number +- 1), which hash-partition evenly
  however large a group is.
* ``linked_series`` does both for rows that have no number yet, and shuffles
  them once: they are sorted into ranges, numbered and linked within each range,
  and the few rows at the ends of ranges are put right afterwards.
* ``fill_down`` carries the last non-null value down a source in row order
  by blocks of rows, carrying each block's last value across the small block
  table and joining it back.

All of them give exactly the results of the plain window functions
``row_number``, ``lag``/``lead`` and ``last(ignorenulls)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import ship_package
from cohortlab.sources.workspace import cut_lineage

# Sorts after every real day, so rows without a date come last.
_NO_DAY = 2**31 - 1


def day_key(day: Column) -> Column:
    """A non-null integer key that sorts like the date, with null dates last."""
    return F.coalesce(F.datediff(day, F.lit("1970-01-01").cast("date")), F.lit(_NO_DAY))


def number_within(df: DataFrame, group: str, day: Column, ties: Sequence[str], row: str,
                  out: str = "position", block: int = 4096) -> DataFrame:
    """Number rows 1, 2, ... within `group`, ordered by (day, *ties, row).

    `row` must be a long that is unique within (group, day, *ties), such as a
    sheet line within its workbook.  Rows with a null `group` are numbered
    among themselves.
    """
    ties = list(ties)
    # a struct equals another one with a null, so the join and the window below share one shuffle of the rows
    base = (df.withColumn("_gk", F.struct(group)).withColumn("_dk", day_key(day))
              .withColumn("_blk", F.floor(F.col(row) / F.lit(block)).cast("long")))
    cell_keys = ["_gk", "_dk", *ties, "_blk"]
    cells = base.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("_cnt"))
    in_day = Window.partitionBy("_gk", "_dk").orderBy(*ties, "_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = cells.withColumn("_off_cell", F.coalesce(F.sum("_cnt").over(in_day), F.lit(0)))
    days = (cells.groupBy("_gk", "_dk").agg(F.sum("_cnt").alias("_day_cnt"))
                 .withColumnRenamed("_gk", "_dg").withColumnRenamed("_dk", "_dd"))
    before_day = Window.partitionBy("_dg").orderBy("_dd").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_off_day", F.coalesce(F.sum("_day_cnt").over(before_day), F.lit(0)))
    renamed = {k: f"_ck{i}" for i, k in enumerate(cell_keys)}
    offsets = (cells.join(days, on=[F.col("_gk") == F.col("_dg"), F.col("_dk") == F.col("_dd")])
                    .select(*[F.col(k).alias(renamed[k]) for k in cell_keys],
                            (F.col("_off_day") + F.col("_off_cell")).alias("_off")))
    join_on = [F.col(k) == F.col(renamed[k]) for k in cell_keys]
    within = Window.partitionBy(*cell_keys).orderBy(row)
    numbered = (base.join(offsets, on=join_on)
                    .drop(*renamed.values())
                    .withColumn(out, (F.col("_off") + F.row_number().over(within)).cast("long")))
    return numbered.drop("_gk", "_dk", "_blk", "_off")


def attach_neighbours(df: DataFrame, group: str, position: str, previous: dict[str, str] | None = None,
                      following: dict[str, str] | None = None) -> DataFrame:
    """Attach columns of the previous and next row of each numbered series.

    `previous` and `following` map a source column to the name it takes on
    the row after or before it.  Both sides are joined on (group, position),
    so every task holds a slice of positions, not a whole group.
    """
    out = df
    for shift, mapping in ((1, previous or {}), (-1, following or {})):
        if not mapping:
            continue
        side = df.select(F.col(group).alias("_g"), (F.col(position) + F.lit(shift)).alias("_p"),
                         *[F.col(src).alias(dst) for src, dst in mapping.items()])
        out = (out.join(side, [out[group].eqNullSafe(side["_g"]), out[position] == side["_p"]], "left")
                  .drop("_g", "_p"))
    return out


def _linked(batches: Iterator[pa.RecordBatch], group: str, previous: list[str], following: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of a task with their number in their group, columns of the rows before and after, and where the task begins and ends.

    The newest row of a batch waits for the next batch, and the row before it stays at hand.
    """
    rest, done, first_number, first_group = None, 0, 1, True
    for batch in chain(batches, [None]):
        parts = [b for b in (rest, batch) if b is not None and b.num_rows]
        if not parts or batch is not None and not batch.num_rows:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        last = rows.num_rows - (batch is not None)
        at = np.arange(rows.num_rows)
        of = rows.column(rows.schema.get_field_index(group)).dictionary_encode(null_encoding="encode").indices.to_numpy()
        new = np.append(True, of[1:] != of[:-1])
        start = np.maximum.accumulate(np.where(new, at, 0))
        number = at - start + np.where(start == 0, first_number, 1)
        head = (start == 0) & first_group
        out = slice(done, last)
        before = pa.array((at - 1)[out], mask=new[out])
        after = pa.array((at + 1)[out], mask=np.append(new[1:], True)[out])
        links = [rows.column(rows.schema.get_field_index(c)).take(to) for names, to in ((previous, before), (following, after)) for c in names]
        ends = np.full(last - done, batch is None)
        columns = [*rows.slice(done, last - done).columns, *links, pa.array(number[out]), pa.array(head[out]), pa.array(ends)]
        yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
        keep = max(last - 1, 0)
        rest, done, first_number, first_group = rows.slice(keep), last - keep, number[keep], head[keep]


def linked_series(df: DataFrame, group: str, order: Sequence[str], out: str, previous: dict[str, str], following: dict[str, str]) -> DataFrame:
    """Number rows 1, 2, ... within `group` by `order`, and attach columns of the previous and the next row.

    `previous` and `following` map a source column to its new name. Nulls of
    `group` are a group of their own. Every row is shuffled once, to the range of
    rows that it is sorted into, so a large group has many tasks.
    """
    ship_package(df.sparkSession)
    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_range", F.spark_partition_id())
    links = [(ranges.schema[source].dataType, name) for names in (previous, following) for source, name in names.items()]
    schema = T.StructType([*ranges.schema.fields, *[T.StructField(name, kind) for kind, name in links], T.StructField(out, T.LongType()),
                           T.StructField("_head", T.BooleanType()), T.StructField("_end", T.BooleanType())])
    sources = list(previous), list(following)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _linked(batches, group, *sources):
            yield batch.rename_columns(schema.names)

    # splitters are sampled anew in every run, so the ranges are stored once and read from there
    rows = cut_lineage(ranges.mapInArrow(link, schema))
    first = F.col("_head") & (F.col(out) == 1)
    heads = rows.where(first).select(F.col(group).alias("_hg"), F.col("_range").alias("_hr"), F.struct(F.lit(0), *following).alias("_next"))
    ends = rows.where("_end").select(F.col(group).alias("_eg"), F.col("_range").alias("_er"), F.col(out).alias("_n"), F.struct(F.lit(0), *previous).alias("_last"))
    # ranges that hold rows of one group, at most two rows for each range
    met = cut_lineage(heads.join(ends, F.col("_hg").eqNullSafe(F.col("_eg")) & (F.col("_er") < F.col("_hr"))))
    earlier = met.groupBy("_hr").agg(F.sum("_n").alias("_before"), F.max_by("_last", "_er").alias("_last"))
    later = met.groupBy("_er").agg(F.min_by("_next", "_hr").alias("_next"))
    whole = (rows.join(F.broadcast(earlier), F.col("_range") == F.col("_hr"), "left")
             .join(F.broadcast(later), F.col("_range") == F.col("_er"), "left"))
    joined = {name: F.when(at_edge, F.col(edge)[source]).otherwise(F.col(name))
              for names, at_edge, edge in ((previous, first, "_last"), (following, F.col("_end"), "_next")) for source, name in names.items()}
    joined[out] = F.col(out) + F.when(F.col("_head"), F.coalesce("_before", F.lit(0))).otherwise(0)
    return whole.select(*df.columns, *[joined[name].alias(name) for name in [out, *previous.values(), *following.values()]])


def fill_down(df: DataFrame, source: str, row: str, column: str, out: str | None = None,
              block: int = 4096) -> DataFrame:
    """Replace nulls in `column` by the nearest non-null value above, within `source`.

    Rows are ordered by `row` (unique within a source).  A value never crosses
    from one source to another; with nothing above it stays null.
    """
    out = out or column
    blocked = df.withColumn("_blk", F.floor(F.col(row) / F.lit(block)).cast("long"))
    upto = Window.partitionBy(source, "_blk").orderBy(row).rowsBetween(Window.unboundedPreceding, 0)
    blocked = blocked.withColumn("_in_blk", F.last(column, ignorenulls=True).over(upto))
    # One row per block (blocks without any value included): its last non-null value.
    known_row = F.when(F.col(column).isNotNull(), F.col(row))
    blocks = blocked.groupBy(source, "_blk").agg(F.max_by(column, known_row).alias("_blk_last"))
    earlier = Window.partitionBy(source).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.withColumn("_carry", F.last("_blk_last", ignorenulls=True).over(earlier))
                     .select(F.col(source).alias("_src"), F.col("_blk").alias("_b"), "_carry"))
    filled = (blocked.join(carried, [blocked[source] == carried["_src"], blocked["_blk"] == carried["_b"]],
                           "left")
                     .drop("_src", "_b"))
    return (filled.withColumn(out, F.coalesce(F.col("_in_blk"), F.col("_carry")))
                  .drop("_blk", "_in_blk", "_carry"))
